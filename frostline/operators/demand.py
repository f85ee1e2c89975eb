"""Seven-day lag features for the demand models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_DAYS = 7

# The models approximate a day's delivery time as its stock divided by this constant.
STOCK_PER_DELIVERY_TIME = 15

DAILY_FEATURES = ("demand", "inventory", "delivery_time", "orders")

# Lag feature columns; ``demand_3`` is the demand three days before the forecast date.
WINDOW_FEATURES = tuple(
    f"{name}_{lag}" for lag in range(1, WINDOW_DAYS + 1) for name in DAILY_FEATURES
)
WINDOW_FEATURES_OLDEST_FIRST = tuple(
    f"{name}_{lag}" for lag in range(WINDOW_DAYS, 0, -1) for name in DAILY_FEATURES
)

_DAILY_WINDOW_SPEC = "PARTITION BY vaccine_id ORDER BY event_date"


def build_demand_windows(daily_stock: DataFrame) -> DataFrame:
    """Return ``demand`` and lag features for each day in ``daily_stock`` with a full week of prior history."""
    return _with_lag_features(daily_stock, ["demand"], newest_lag=1)


def get_latest_windows(daily_stock: DataFrame) -> DataFrame:
    """Return each vaccine's latest full week of features, ending on ``event_date``, to forecast the next day."""
    is_last = (
        F.lead("event_date")
        .over(Window.partitionBy("vaccine_id").orderBy("event_date"))
        .isNull()
    )
    windows = _with_lag_features(
        daily_stock.withColumn("is_last", is_last), ["is_last"], newest_lag=0
    )
    return windows.where("is_last").drop("is_last")


def _with_lag_features(
    daily_stock: DataFrame, passthrough_cols: list[str], newest_lag: int
) -> DataFrame:
    source_exprs = (
        "demand",
        "stock",
        f"stock / {STOCK_PER_DELIVERY_TIME}",
        "order_count",
    )
    lag_exprs = [
        f"lag({source_expr}, {newest_lag + lag - 1}) OVER ({_DAILY_WINDOW_SPEC}) AS {name}_{lag}"
        for lag in range(1, WINDOW_DAYS + 1)
        for name, source_expr in zip(DAILY_FEATURES, source_exprs)
    ]
    return daily_stock.selectExpr(
        "vaccine_id", "event_date", *passthrough_cols, *lag_exprs
    ).where(f"demand_{WINDOW_DAYS} IS NOT NULL")
