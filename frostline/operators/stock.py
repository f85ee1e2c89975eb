"""Reports on the stock ledger."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.arrival import ALLOWED_LATENESS, is_late_arrival
from frostline.functions.columns import total
from frostline.functions.times import to_date
from frostline.operators.ledger import compute_ledger
from frostline.operators.movements import is_draw, signed_quantity
from frostline.operators.timeline import Timeline
from frostline.sources.storage import materialize


def get_latest_stock(ledger: DataFrame) -> DataFrame:
    """Return each warehouse's stock level after its latest event, with that event's timestamp."""
    return ledger.groupBy("warehouse_id").agg(
        F.max_by("stock", "seq").alias("stock"), F.max("ts").alias("ts")
    )


def daily_stock(ledger: DataFrame, time_col: str = "ts") -> DataFrame:
    """Compute closing stock and demand per vaccine for every day from its first event through its last.

    Demand is the quantity ordered, whether or not the warehouse could fulfil it.
    """
    return fill_missing_dates(active_days(ledger, time_col))


def active_days(ledger: DataFrame, time_col: str = "ts") -> DataFrame:
    """Aggregate events per vaccine and ``day`` into closing ``seq`` and ``stock``, ``demand`` and ``order_count``."""
    return ledger.groupBy(
        F.col("warehouse_id").alias("vaccine_id"), to_date(time_col).alias("day")
    ).agg(
        F.max("seq").alias("seq"),
        F.max_by("stock", "seq").alias("stock"),
        total("quantity", is_draw()).alias("demand"),
        F.count_if(is_draw()).alias("order_count"),
    )


def fill_missing_dates(daily_totals: DataFrame) -> DataFrame:
    """Fill date gaps in the ``active_days`` output, forward-filling stock and setting demand and order count to 0."""
    day_before_next_event = F.date_sub(
        F.lead("day").over(Window.partitionBy("vaccine_id").orderBy("day")), 1
    )
    return (
        daily_totals.withColumn(
            "holds_through", F.coalesce(day_before_next_event, "day")
        )
        .withColumn("event_date", F.explode(F.sequence("day", "holds_through")))
        .selectExpr(
            "vaccine_id",
            "event_date",
            "stock",
            "if(event_date = day, demand, 0) AS demand",
            "if(event_date = day, order_count, 0) AS order_count",
        )
    )


def compute_days_of_cover(daily_totals: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute how many days each closing stock level would last at the trailing average demand."""
    trailing_window = (
        Window.partitionBy("vaccine_id")
        .orderBy("event_date")
        .rowsBetween(1 - window_days, 0)
    )
    return daily_totals.select(
        "vaccine_id",
        "event_date",
        "stock",
        F.avg("demand").over(trailing_window).alias("mean_demand"),
    ).withColumn(
        "cover_days",
        F.expr("CASE WHEN mean_demand > 0 THEN greatest(stock, 0) / mean_demand END"),
    )


def stockout_periods(ledger: DataFrame) -> DataFrame:
    """Find the periods when a warehouse's stock was at or below 0, up to the event that made it positive again.

    The previous level can be derived from each ledger row, so only the rows in or just after a stockout are sorted.
    """
    stock_delta = F.when(F.col("applied"), signed_quantity()).otherwise(0)
    is_stockout = F.col("stock") <= 0
    was_stockout = (F.col("seq") > 1) & (F.col("stock") - stock_delta <= 0)
    flagged_ledger = ledger.select(
        "warehouse_id",
        "seq",
        "ts",
        "kind",
        "stock",
        "applied",
        was_stockout.alias("was_out"),
    )
    return (
        Timeline.of(
            materialize(flagged_ledger.where(is_stockout | F.col("was_out"))),
            ["warehouse_id"],
            ["seq"],
        )
        .running_sum(period_no=F.expr("if(was_out, 0, 1)"))
        .rows.groupBy("warehouse_id", "period_no")
        .agg(
            F.min("ts").alias("started_at"),
            F.max(F.when(~is_stockout, F.col("ts"))).alias("ended_at"),
            F.count_if(is_stockout & is_draw()).alias("draws"),
            F.count_if(~F.col("applied")).alias("skipped_draws"),
            F.min("stock").alias("lowest_stock"),
        )
    )


def summarize_fulfilment(ledger: DataFrame) -> DataFrame:
    """Count each hospital's draws by outcome: fully covered, overdrawn, or skipped because of a stockout."""
    is_covered = F.expr("applied AND stock >= 0")
    return (
        ledger.where(is_draw())
        .groupBy("hospital_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_covered).alias("covered"),
            F.count_if(F.expr("applied AND stock < 0")).alias("overdrawn"),
            F.count_if(~F.col("applied")).alias("skipped"),
            total("quantity").alias("ordered_units"),
            total("quantity", is_covered).alias("covered_units"),
        )
    )


def reconcile_late_movements(
    movements: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compare final stock with and without the late-arriving movements that a streaming job would exclude.

    Excluding a movement changes which draws are skipped, so both ledgers are computed, in a single pass.
    """
    replicated_movements = movements.withColumn(
        "late", is_late_arrival(allowed_lateness)
    ).withColumn("live", F.expr("explode(if(late, array(false), array(false, true)))"))

    def get_final_stock(in_ledger: Column) -> Column:
        return F.coalesce(F.max_by("stock", F.when(in_ledger, F.col("seq"))), F.lit(0))

    return (
        compute_ledger(
            replicated_movements, keys=["warehouse_id", "live"], keep=["late"]
        )
        .groupBy("warehouse_id")
        .agg(
            F.count_if("late").alias("late_events"),
            get_final_stock(~F.col("live")).alias("full_stock"),
            get_final_stock(F.col("live")).alias("live_stock"),
        )
        .withColumn("difference", F.expr("full_stock - live_stock"))
    )
