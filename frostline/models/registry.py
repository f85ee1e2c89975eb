"""A versioned registry of the three scoring models. Each version takes effect at a given arrival time."""

from datetime import datetime

from frostline.models.rollout import LOADERS, Model, Rollout, Stage
from frostline.models.weights import WEIGHTS_SCHEMA, build_weights_table
from frostline.sources.store import Draft, VersionedStore, Table

Models = dict[str, Model]

_WEIGHTS = Table("model_weights", WEIGHTS_SCHEMA)


class ModelRegistry:
    """A store in which every version is a full snapshot of the ``model_weights`` table."""

    def __init__(self, store: VersionedStore):
        self.store = store
        self._loaded: dict[int, Models] = {}

    def models(self, version: int) -> Models:
        """Return the models of a version, caching them after the first load."""
        if version not in self._loaded:
            weights = self.store.read(_WEIGHTS, version)
            self._loaded[version] = {
                name: load(weights) for name, load in LOADERS.items()
            }
        return self._loaded[version]

    def since(self, version: int) -> datetime:
        return datetime.fromisoformat(self.store.notes(version)["since"])

    def rollouts(self, start: datetime) -> dict[str, Rollout]:
        """Return each model's rollout of the versions that apply to messages received at or after ``start``."""
        first_version = latest_version = self.store.version
        while self.since(first_version) > start:
            first_version -= 1
        start_times = {
            version: self.since(version)
            for version in range(first_version, latest_version + 1)
        }
        return {
            name: Rollout(
                [
                    Stage(since, version, self.models(version)[name])
                    for version, since in start_times.items()
                ]
            )
            for name in LOADERS
        }

    def save(self, models: Models, effective_from: datetime, draft: Draft) -> None:
        """Write the models and their effective time to the draft version."""
        tensors = {name: model.tensors() for name, model in models.items()}
        draft.write(_WEIGHTS, build_weights_table(self.store.spark, tensors))
        draft.notes["since"] = effective_from.isoformat()
