"""Model weights stored as tables with one row per matrix cell: ``model_name, tensor, row_no, col_no, weight``."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.sources.tables import SCHEMAS

WEIGHTS_SCHEMA = SCHEMAS["model_weights"]
_COLUMNS = ("model_name", "tensor", "row_no", "col_no", "weight")

# Matrices keyed by name. Vectors are stored as single-row matrices.
Tensors = dict[str, np.ndarray]
Shapes = Mapping[str, tuple[int, int]]


def load_tensors(weights: DataFrame, model_name: str, shapes: Shapes) -> Tensors:
    """Load one model's tensors. Missing cells default to 0; out-of-bounds cells are filtered out before collecting."""
    in_bounds = " OR ".join(
        f"(tensor = '{name}' AND row_no < {n_rows} AND col_no < {n_cols})"
        for name, (n_rows, n_cols) in shapes.items()
    )
    cells = weights.where(F.col("model_name") == model_name).where(
        f"row_no >= 0 AND col_no >= 0 AND ({in_bounds})"
    )
    tensors = {name: np.zeros(shape) for name, shape in shapes.items()}
    for name, row, column, weight in cells.select(
        "tensor", "row_no", "col_no", "weight"
    ).collect():
        tensors[name][row, column] = weight
    return tensors


def build_weights_table(
    spark: SparkSession, models: Mapping[str, Tensors]
) -> DataFrame:
    """Build a DataFrame with one row per matrix cell of the given models."""
    cells = [
        (model_name, name, row, column, float(weight))
        for model_name, tensors in models.items()
        for name, matrix in tensors.items()
        for (row, column), weight in np.ndenumerate(np.atleast_2d(matrix))
    ]
    columns = {
        name: [cell[index] for cell in cells] for index, name in enumerate(_COLUMNS)
    }
    return spark.createDataFrame(pa.table(columns), WEIGHTS_SCHEMA).coalesce(1)


def save_weights(
    spark: SparkSession, path: str, models: Mapping[str, Tensors]
) -> DataFrame:
    """Write the models to a new Parquet table and return a DataFrame that reads from it."""
    build_weights_table(spark, models).write.parquet(path)
    return read_weights(spark, path)


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WEIGHTS_SCHEMA).parquet(path)
