"""Fitted coefficients as column arithmetic, so that small models score inside generated code."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_sum(
    names: Iterable[str], weights: Iterable[float], bias: float = 0.0
) -> Column:
    """The named columns times their weights, plus a bias; null if any of the columns is."""
    terms = [
        f"`{name}` * {_double_literal(weight)}"
        for name, weight in zip(names, weights, strict=True)
    ]
    return F.expr(" + ".join([*terms, _double_literal(bias)]))


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"
