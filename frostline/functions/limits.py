"""Cold-chain limits for vaccine transport."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostline.functions.columns import ColumnOrName, as_column

MEASURES = ("temperature", "humidity", "radiation")
RED, GREEN = "RED", "GREEN"


@dataclass(frozen=True)
class Limits:
    """Cold-chain limits. Temperature bounds are inclusive; the humidity and radiation upper bounds are exclusive.

    A null measure violates no limit. NaN compares greater than any number, so a faulty sensor triggers a violation.
    """

    min_temperature: float = 2.0
    max_temperature: float = 8.0
    humidity: float = 55.0
    radiation: float = 1380.0

    def causes(self) -> dict[str, Column]:
        """Return one predicate per violation type."""
        return {
            "too_cold": F.col("temperature") < self.min_temperature,
            "too_warm": F.col("temperature") > self.max_temperature,
            "too_humid": F.col("humidity") >= self.humidity,
            "irradiated": F.col("radiation") >= self.radiation,
        }

    def violated(self) -> Column:
        """Check whether a reading violates any limit; never null."""
        return F.coalesce(reduce(operator.or_, self.causes().values()), F.lit(False))


COLD_CHAIN = Limits()


def violation_status(violation_flag: ColumnOrName) -> Column:
    """Map a violation flag to the ``RED`` or ``GREEN`` status shown to operators."""
    return F.when(as_column(violation_flag), RED).otherwise(GREEN)
