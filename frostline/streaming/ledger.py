"""Streaming stock ledger built from the factory and order topics."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.arrival import ALLOWED_LATENESS, is_late_arrival
from frostline.operators.ledger import (
    ARRIVAL_ORDER,
    LEDGER_RESULT_SCHEMA,
    EVENT_ORDER,
    get_closing_balances,
    compute_ledger,
)
from frostline.operators.movements import (
    ADDITION,
    DRAW,
    FACTORY_SLOTS,
    filter_valid_movements,
    build_stock_movements,
    with_vaccine_id,
)
from frostline.session import run_concurrently
from frostline.sources.store import Draft, KeyedTable, Table
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Flow
from frostline.streaming.ordered import OrderedStep, OrderedStream, get_step_row_bound

# Callback that receives the movements booked in a micro-batch and the draft version that will commit them. After a
# crash it is called again with the same rows and version number.
Subscriber = Callable[[DataFrame, Draft], None]


def live_movements(deployment: Deployment) -> DataFrame:
    """Combine the factory and order topics into a single stream of stock movements."""
    return build_stock_movements(
        deployment.stream("factory_messages"), deployment.stream("order_messages")
    )


class StreamingLedger:
    """Books movements to an append-only journal in arrival order, once both topics' watermarks have passed them.

    The journal, balances and buffered movements are committed atomically, so stock levels stay consistent across
    restarts.

    Args:
        job_name: Name of the job that owns this ledger.
        movements_df: A stream from ``build_stock_movements``. Defaults to the deployment's ``live_movements``.
        keep: Columns to pass through to the journal in addition to those required for booking.
    """

    order: Sequence[str] = ARRIVAL_ORDER
    lateness = timedelta(0)

    def __init__(
        self,
        deployment: Deployment,
        job_name: str,
        movements_df: DataFrame | None = None,
        keep: Sequence[str] = (),
    ):
        movements_df = (
            live_movements(deployment) if movements_df is None else movements_df
        )
        self.store = deployment.store(f"{job_name}/ledger")
        self._movements = movements_df.select(
            *dict.fromkeys(["warehouse_id", *self.order, "quantity", *keep])
        )
        self._keep = keep
        self._patience = deployment.patience
        self._journal = Table(
            "journal", f"{self._movements.schema.toDDL()}, {LEDGER_RESULT_SCHEMA}"
        )
        warehouse_ddl = movements_df.select("warehouse_id").schema.toDDL()
        self._balances = KeyedTable(
            "balances", f"{warehouse_ddl}, seq BIGINT, stock BIGINT", ("warehouse_id",)
        )

    def flow(self, *subscribers: Subscriber) -> Flow:
        """Create a flow that updates the ledger and passes booked movements to all subscribers concurrently."""
        return self.flow_with(
            lambda movements_df, draft, watermark: self.book(
                movements_df, draft, *subscribers
            )
        )

    def flow_with(self, step: OrderedStep) -> Flow:
        """Create a flow that passes movements, including incomplete ones, to a step that must call ``book`` itself."""
        return OrderedStream(
            self._movements,
            self.store,
            step,
            self._patience,
            topic="kind",
            topics=[str(ADDITION), str(DRAW)],
            clock=self.order[0],
            lateness=self.lateness,
        ).flow("ledger")

    def book(
        self, movements_df: DataFrame, draft: Draft, *subscribers: Subscriber
    ) -> DataFrame:
        """Book the movements of one ``OrderedStep`` to this ledger's store and return the new journal entries."""
        self._book(movements_df, draft)
        booked_df = with_vaccine_id(draft.read(self._journal))
        run_concurrently(
            self.store.spark,
            lambda callback: callback(booked_df, draft),
            [self._carry_forward, *subscribers],
        )
        return booked_df

    def journal(self) -> DataFrame:
        """Return all movements booked so far."""
        return with_vaccine_id(self.store.read_all(self._journal))

    def journal_after(self, draft: Draft, version: int) -> DataFrame:
        """Return the movements booked after ``version``, including uncommitted ones in ``draft``."""
        uncommitted_df = draft.read(self._journal).where(F.lit(draft.version > version))
        return self.store.read_all(self._journal, after=version).union(uncommitted_df)

    def _book(self, movements_df: DataFrame, draft: Draft) -> None:
        balances_df = self.store.current(self._balances, among=movements_df)
        max_rows = len(FACTORY_SLOTS) * get_step_row_bound(draft)
        booked_df = compute_ledger(
            movements_df,
            self.order,
            keep=self._keep,
            balances=balances_df,
            most_rows=max_rows,
        )
        draft.write(self._journal, booked_df)

    def _carry_forward(self, booked_df: DataFrame, draft: Draft) -> None:
        draft.upsert(self._balances, get_closing_balances(booked_df))


class EventTimeLedger(StreamingLedger):
    """Books movements in event-time order. Those delayed by more than ``lateness`` go to a separate table."""

    order = EVENT_ORDER

    def __init__(
        self,
        deployment: Deployment,
        job_name: str,
        movements_df: DataFrame | None = None,
        lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(deployment, job_name, movements_df, keep=["received_at"])
        self.lateness = lateness
        self._late = Table("late", self._movements.schema.toDDL())

    def late_movements(self) -> DataFrame:
        """Return all movements excluded as late so far."""
        return self.store.read_all(self._late)

    def late_count(self) -> int:
        """Return the number of late movements from the store metadata, without triggering a Spark job."""
        return self.store.notes().get("late_movements", 0)

    def _book(self, movements_df: DataFrame, draft: Draft) -> None:
        is_late = is_late_arrival(self.lateness)
        draft.write(self._late, filter_valid_movements(movements_df).where(is_late))
        draft.notes["late_movements"] = (
            self.late_count() + draft.read(self._late).count()
        )
        super()._book(movements_df.where(~is_late), draft)
