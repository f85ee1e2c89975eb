"""Retrain the scoring models on live data, promoting a candidate only if it outperforms the current model."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.times import to_date, timestamp_ntz_literal
from frostline.models.delivery import DELIVERY_MODEL
from frostline.models.forecaster import (
    DEMAND_MODEL,
    build_demand_examples,
    train_demand_model,
)
from frostline.models.inventory import (
    INVENTORY_MODEL,
    train_inventory_model,
    with_stock_error,
)
from frostline.models.registry import ModelRegistry, Models
from frostline.models.rollout import Model
from frostline.models.training import aggregate_examples
from frostline.operators.demand import build_demand_windows
from frostline.operators.ledger import compute_ledger
from frostline.operators.movements import (
    read_archived_movements,
    is_addition,
    is_draw,
    with_vaccine_id,
)
from frostline.operators.orders import (
    ORDER_FEATURES,
    complete,
    with_delivery_estimate,
    with_features,
)
from frostline.operators.stock import active_days, fill_missing_dates
from frostline.session import run_concurrently
from frostline.sources.storage import cached, materialize, scratch_scope
from frostline.sources.store import Draft, Table
from frostline.sources.tables import Tables

# Incremental training data: each version appends to these tables.
_ORDER_EXAMPLES = Table(
    "orders",
    f"day DATE, {', '.join(f'{name} INT' for name in ORDER_FEATURES)}, count BIGINT",
)
_STOCK_LEVEL_EXAMPLES = Table("levels", "day DATE, stock BIGINT, count BIGINT")
_DAILY_DEMAND = Table(
    "days",
    "vaccine_id BIGINT, day DATE, seq BIGINT, stock BIGINT, demand BIGINT, order_count BIGINT",
)

# Stock and demand drift beyond any stored scaling range, so these models are trained from scratch with new scaling.
_FROM_SCRATCH_TRAINERS = {
    INVENTORY_MODEL: train_inventory_model,
    DEMAND_MODEL: train_demand_model,
}


@dataclass(frozen=True)
class Trial:
    """The current model and a newly trained candidate, with their mean absolute errors on the same holdout set."""

    current: Model
    candidate: Model
    current_error: float | None
    candidate_error: float | None

    @classmethod
    def run(
        cls,
        current: Model,
        train: Callable[[], Model | None],
        metric: Callable[[Model], float | None],
    ) -> "Trial":
        """Train a candidate and evaluate both models. Training is skipped if there is no holdout data."""
        current_error = metric(current)
        if current_error is None:
            return cls(current, current, None, None)
        candidate = train() or current
        return cls(current, candidate, current_error, metric(candidate))

    @property
    def winner(self) -> Model:
        """The model with the lower error. The current model is kept on a tie or if there is no holdout data."""
        improved = (
            self.current_error is not None and self.candidate_error < self.current_error
        )
        return self.candidate if improved else self.current

    @property
    def errors(self) -> dict[str, float | None]:
        return {"current": self.current_error, "candidate": self.candidate_error}


@dataclass(frozen=True)
class ModelRetrainer:
    """Adds versions to a registry, each trained on the archive and all live movements before its effective time.

    Each movement is read once and aggregated into example counts, which later versions sum. A version's notes
    record each model's ``errors`` and its number of training and holdout ``examples``.

    Attributes:
        tables: The route and archive tables.
        held_out: The number of most recent full days excluded from training and used for evaluation.
    """

    registry: ModelRegistry
    tables: Tables
    held_out: timedelta = timedelta(days=2)

    def begin(self, get_models: Callable[[], Models]) -> None:
        """Write version 1, if it does not exist, with the given models and examples aggregated from the archive."""
        if self.registry.store.version == 0:
            with scratch_scope(), self.registry.store.commit() as draft:
                ledger = compute_ledger(
                    read_archived_movements(self.tables), keep=["hospital_id"]
                )
                self._boil_down(
                    materialize(ledger.drop("message_id", "slot", "applied")),
                    "ts",
                    draft,
                )
                self.registry.save(get_models(), datetime.min, draft)

    def run(
        self,
        cutoff: datetime,
        journal_version: int,
        read_journal_after: Callable[[int], DataFrame],
    ) -> None:
        """Add the version that takes effect at the midnight ``cutoff``, unless it already exists.

        Args:
            journal_version: A version of the live ledger that includes everything received before ``cutoff``.
            read_journal_after: Returns the movements committed after a given version, up to ``journal_version``,
                with ``ts`` and ``hospital_id``.
        """
        store = self.registry.store
        if self.registry.since(store.version) >= cutoff:
            return
        models = self.registry.models(store.version)
        with scratch_scope(), store.commit() as draft:
            new = read_journal_after(draft.notes.get("journal_version", 0))
            deferred = Table("ahead", new.schema.toDDL())
            is_due = F.col("received_at") < timestamp_ntz_literal(cutoff)
            unprocessed = store.read(deferred).unionByName(new)
            draft.write(deferred, unprocessed.where(~is_due))
            self._boil_down(unprocessed.where(is_due), "received_at", draft)

            draft.notes.update(journal_version=journal_version, errors={}, examples={})
            best_models = run_concurrently(
                store.spark, partial(self._try_out, models, cutoff, draft), models
            )
            self.registry.save(dict(zip(models, best_models)), cutoff, draft)

    def _boil_down(self, ledger: DataFrame, time_col: str, draft: Draft) -> None:
        movements = with_vaccine_id(ledger).withColumn("day", to_date(time_col))
        orders = complete(
            with_features(
                with_delivery_estimate(movements.where(is_draw()), self.tables.routes())
            )
        )
        aggregates = {
            _ORDER_EXAMPLES: aggregate_examples(orders, ["day", *ORDER_FEATURES]),
            _STOCK_LEVEL_EXAMPLES: aggregate_examples(
                movements.where(is_addition()), ["day", "stock"]
            ),
            _DAILY_DEMAND: active_days(ledger, time_col).withColumn(
                "vaccine_id", F.col("vaccine_id").cast("long")
            ),
        }
        run_concurrently(
            self.tables.spark,
            lambda table: draft.write(table, aggregates[table]),
            aggregates,
        )

    def _try_out(
        self, current_models: Models, cutoff: datetime, draft: Draft, name: str
    ) -> Model:
        archived, live = self._examples(name, draft)
        is_held_out = F.col("day") >= (cutoff - self.held_out).date()
        history = archived.unionByName(
            live.where(~is_held_out), allowMissingColumns=True
        ).drop("day")
        training = materialize(
            history.groupBy(*history.drop("count").columns).agg(
                F.sum("count").alias("count")
            )
        )

        def compute_mae(model: Model) -> float | None:
            # The inventory scaler is refitted on every run, so errors are only comparable in units of stock.
            errors = (
                with_stock_error(model, holdout)
                if name == INVENTORY_MODEL
                else model.score(holdout, "error")
            )
            return errors.agg(F.expr("sum(error * count) / sum(count)")).first()[0]

        with cached(live.where(is_held_out)) as holdout:
            train = _FROM_SCRATCH_TRAINERS.get(name, current_models[name].trained_on)
            trial = Trial.run(
                current_models[name], partial(train, training), compute_mae
            )
            draft.notes["examples"][name] = {
                "training": _count_examples(training),
                "held_out": _count_examples(holdout),
            }
        draft.notes["errors"][name] = trial.errors
        return trial.winner

    def _examples(self, name: str, draft: Draft) -> tuple[DataFrame, DataFrame]:
        """Return a model's archived and live examples. The live examples include their arrival ``day``."""
        table = {
            DELIVERY_MODEL: _ORDER_EXAMPLES,
            INVENTORY_MODEL: _STOCK_LEVEL_EXAMPLES,
            DEMAND_MODEL: _DAILY_DEMAND,
        }[name]
        archived = draft.store.read(table, 1)
        live = draft.store.read_all(table, after=1).union(draft.read(table))
        if name != DEMAND_MODEL:
            return archived, live
        # Late-arriving data may add to a day that an earlier version has already aggregated.
        sums = [F.sum(column).alias(column) for column in ("demand", "order_count")]
        daily_demand = live.groupBy("vaccine_id", "day").agg(
            F.max_by("stock", "seq").alias("stock"), *sums
        )
        windows = build_demand_windows(
            fill_missing_dates(daily_demand)
        ).withColumnRenamed("event_date", "day")
        return build_demand_examples(
            build_demand_windows(fill_missing_dates(archived))
        ), build_demand_examples(windows, "day")


def _count_examples(examples: DataFrame) -> int:
    return examples.agg(F.sum("count")).first()[0] or 0
