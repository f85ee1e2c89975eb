"""Normalize factory deliveries and hospital orders into a common stock movement schema.

Warehouse *i* holds vaccine *i*, so a vaccine id is also a warehouse id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.columns import filter_not_null
from frostline.sources.storage import materialize
from frostline.sources.tables import Tables

# Values of the ``kind`` column. Additions sort first when timestamps tie.
ADDITION, DRAW = 0, 1

# A factory update has two numbered slots. An order has none and is assigned slot 0.
FACTORY_SLOTS = (1, 2)
ORDER_SLOT = 0


def is_addition() -> Column:
    return F.col("kind") == ADDITION


def is_draw() -> Column:
    return F.col("kind") == DRAW


def signed_quantity() -> Column:
    """Return the stock change if the movement is applied: its quantity, negated for draws."""
    quantity = F.col("quantity").cast("long")
    return F.when(is_draw(), -quantity).otherwise(quantity)


def unpivot_factory_slots(updates: DataFrame) -> DataFrame:
    """Unpivot each update into two rows with ``slot``, ``warehouse_id``, ``vaccine_id``, ``quantity``, ``batch_id``."""
    slot_cols = [
        (f"vaccine_id_{slot}", f"quantity_id_{slot}", f"batch_id_{slot}")
        for slot in FACTORY_SLOTS
    ]
    stack_args = ", ".join(
        f"{slot}, {', '.join(names)}" for slot, names in zip(FACTORY_SLOTS, slot_cols)
    )
    return (
        updates.drop("slot")
        .selectExpr(
            "*",
            f"stack({len(slot_cols)}, {stack_args}) AS (slot, vaccine_id, quantity, batch_id)",
        )
        .drop(*(name for names in slot_cols for name in names))
        .withColumn("warehouse_id", F.col("vaccine_id"))
    )


def build_stock_movements(updates: DataFrame, orders: DataFrame) -> DataFrame:
    """Union factory slots as additions with orders as draws, including incomplete records."""
    additions = unpivot_factory_slots(updates).withColumn("kind", F.lit(ADDITION))
    draws = orders.withColumns(
        {
            "warehouse_id": F.col("vaccine_id"),
            "slot": F.lit(ORDER_SLOT),
            "kind": F.lit(DRAW),
        }
    )
    return additions.unionByName(draws, allowMissingColumns=True)


def with_vaccine_id(ledger: DataFrame) -> DataFrame:
    """Add the ``vaccine_id`` that each row's warehouse holds."""
    return ledger.withColumn("vaccine_id", F.col("warehouse_id"))


def filter_valid_movements(movements: DataFrame, time_col: str = "ts") -> DataFrame:
    """Keep movements with a non-null ``warehouse_id``, ``quantity`` and ``time_col``, as the ledger requires."""
    return filter_not_null(
        movements.where("warehouse_id IS NOT NULL AND quantity IS NOT NULL"), time_col
    )


def read_archived_movements(tables: Tables) -> DataFrame:
    """Build stock movements from the archived factory updates and orders."""
    return build_stock_movements(tables.factory_updates(), tables.orders())


def filter_by_warehouses(movements: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Keep the full movement history of each warehouse in ``warehouses``; ledgers are independent of each other.

    The ids are materialized first, so Spark knows their size and can broadcast a small set to avoid a shuffle.
    """
    return movements.join(
        materialize(warehouses.select("warehouse_id").distinct()),
        "warehouse_id",
        "left_semi",
    )
