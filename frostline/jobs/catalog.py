"""Registry of streaming jobs by name. Each job's directories under ``checkpoints`` and ``results`` use that name."""

from collections.abc import Callable

from frostline.jobs import (
    archives,
    fleet,
    intake,
    model_refresh,
    order_totals,
    predictions,
    resends,
    serving,
    silences,
    stock,
    supply_chain,
)
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Job

JOBS: dict[str, Callable[[Deployment], Job]] = {
    job.__name__: job
    for job in (
        supply_chain.all_streams,
        supply_chain.sensor_violations,
        supply_chain.confirm_orders,
        supply_chain.warehouse_inventory,
        supply_chain.inventory_updates,
        supply_chain.live_stock,
        supply_chain.orders_and_stock,
        intake.screened_intake,
        serving.serving_tables,
        stock.event_time_stock,
        stock.inventory_levels,
        predictions.fitted_predictions,
        model_refresh.model_refresh,
        order_totals.order_tiles,
        order_totals.daily_demand,
        resends.drop_resent_orders,
        fleet.violation_windows,
        fleet.violation_alerts,
        fleet.vehicle_states,
        silences.silent_vehicles,
        archives.flagged_archive,
        archives.confirmed_archive,
    )
}
