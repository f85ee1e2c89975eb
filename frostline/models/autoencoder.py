"""An autoencoder with one hidden layer. High reconstruction error indicates input unlike the training data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.linear import weighted_sum
from frostline.models.scaling import MinMaxScale
from frostline.models.training import TrainingSchedule, train
from frostline.models.weights import Tensors, load_tensors

SCHEDULE = TrainingSchedule(steps=15, first_step=0.002)


@dataclass(frozen=True)
class Autoencoder:
    """Reconstructs scaled inputs ``s`` as ``tanh(s w1 + b1) w2 + b2``. Scoring uses native column expressions."""

    inputs: tuple[str, ...]
    scale: MinMaxScale
    layers: Tensors

    @classmethod
    def load(
        cls,
        weights_df: DataFrame,
        model_name: str,
        input_cols: Sequence[str],
        n_hidden: int,
    ) -> "Autoencoder":
        """Load a model with up to ``n_hidden`` hidden units. Missing units have zero weights and no effect."""
        n_inputs = len(input_cols)
        shapes = {
            "w1": (n_inputs, n_hidden),
            "b1": (1, n_hidden),
            "w2": (n_hidden, n_inputs),
            "b2": (1, n_inputs),
        }
        tensors = load_tensors(
            weights_df, model_name, {**shapes, **MinMaxScale.shapes(n_inputs)}
        )
        return cls(
            tuple(input_cols),
            MinMaxScale.from_tensors(tensors),
            {name: tensors[name] for name in shapes},
        )

    @classmethod
    def projecting(
        cls,
        input_cols: Sequence[str],
        scale: MinMaxScale,
        centre: np.ndarray,
        directions: np.ndarray,
    ) -> "Autoencoder":
        """Create an untrained model, one hidden unit per direction, that projects onto their span near ``centre``."""
        centre = np.atleast_2d(centre)
        layers = {
            "w1": directions,
            "b1": -centre @ directions,
            "w2": np.linalg.pinv(directions),
            "b2": centre,
        }
        return cls(tuple(input_cols), scale, layers)

    def tensors(self) -> Tensors:
        """Return the layer and scaling tensors to persist, as expected by ``load``."""
        return {**self.layers, **self.scale.tensors()}

    def trained_on(
        self, examples: DataFrame, schedule: TrainingSchedule = SCHEDULE
    ) -> "Autoencoder":
        """Return a copy trained on the ``aggregate_examples`` output for the unscaled inputs. Scaling is unchanged."""
        return replace(
            self,
            layers=train(examples, self.inputs, self.layers, self.gradient, schedule),
        )

    def rescaled_to(self, rows: DataFrame) -> "Autoencoder":
        """Return a copy with min-max scaling refitted on ``rows``, or this model if ``rows`` is empty."""
        *bounds, count = rows.agg(
            *map(F.min, self.inputs), *map(F.max, self.inputs), F.count("*")
        ).first()
        return (
            replace(
                self, scale=MinMaxScale(*np.array(bounds, dtype=float).reshape(2, -1))
            )
            if count
            else self
        )

    def reconstruct(self, rows: DataFrame) -> DataFrame:
        """Add ``<input>_scaled`` and its reconstruction ``<input>_out`` for every input."""
        w1, b1, w2, b2 = (self.layers[name] for name in ("w1", "b1", "w2", "b2"))
        scaled_cols = [f"{name}_scaled" for name in self.inputs]
        hidden = {
            f"_unit_{i}": F.tanh(weighted_sum(scaled_cols, w1[:, i], b1[0, i]))
            for i in range(w1.shape[1])
        }
        outputs = {
            f"{name}_out": weighted_sum(hidden, w2[:, i], b2[0, i])
            for i, name in enumerate(self.inputs)
        }
        rows = self.scale.scale_columns(rows, self.inputs, "_scaled")
        return rows.withColumns(hidden).withColumns(outputs).drop(*hidden)

    def mean_error(self) -> Column:
        """Return the mean absolute error (anomaly score) of reconstructed rows, or null if any input is null."""
        return F.expr(f"({' + '.join(self._errors())}) / {len(self.inputs)}")

    def worst_input(self) -> Column:
        """Return the name of the first input with the largest reconstruction error, or null if any input is null."""
        errors = f"array({', '.join(self._errors())})"
        return F.get(
            F.lit(list(self.inputs)),
            F.expr(f"int(array_position({errors}, array_max({errors}))) - 1"),
        )

    def score(self, rows: DataFrame, score_col: str) -> DataFrame:
        """Add the anomaly score as ``score_col``, without the intermediate columns."""
        return self.reconstruct(rows).select(
            *rows.columns, self.mean_error().alias(score_col)
        )

    def gradient(
        self, layers: Tensors, values: np.ndarray, counts: np.ndarray
    ) -> Tensors:
        """Compute the gradient of the summed absolute error, which is more robust to outliers than squared error."""
        scaled = self.scale.scale(values)
        hidden = np.tanh(scaled @ layers["w1"] + layers["b1"])
        d_output = (
            np.sign(hidden @ layers["w2"] + layers["b2"] - scaled) * counts[:, None]
        )
        d_hidden = d_output @ layers["w2"].T * (1 - hidden**2)
        return {
            "w1": scaled.T @ d_hidden,
            "b1": d_hidden.sum(0),
            "w2": hidden.T @ d_output,
            "b2": d_output.sum(0),
        }

    def _errors(self) -> list[str]:
        return [f"abs({name}_out - {name}_scaled)" for name in self.inputs]
