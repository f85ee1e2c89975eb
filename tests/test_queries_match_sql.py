"""Compare every query that can be expressed in SQL with its reference SQL, executed in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from frostline.plans import jobs, streams
from frostline.plans.catalog import QUERIES
from frostline.session import HOT_KEY_ROWS, REPLAY_BYTES_PER_CORE
from tests.support import (
    assert_same_rows,
    copy_as_part_files,
    run_sql,
    create_isolated_session,
)


def get_reference_sql(name):
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
STREAMING_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if QUERIES[name].__module__ in (jobs.__name__, streams.__name__)
]
ORDER_DEPENDENT_QUERIES = [
    "violation_episodes",
    "temperature_exposure",
    "vehicle_trips",
    "cargo_exposure",
    "stock_additions",
    "stock_guarded",
    "stockout_periods",
    "batch_trace",
    "factory_batch_gaps",
    "restock_wait",
    "stock_late_reconciliation",
    "inventory_updates_job",
    "violation_alerts_stream",
]
# Smaller than both the sensor and order topics in awkward_dir, so every job needs several micro-batches.
BATCH_BYTES = 18_000
QUERIES_BY_SCENARIO = {
    "sample": QUERIES_WITH_SQL,
    "awkward": QUERIES_WITH_SQL,
    "empty": list(QUERIES),
    "hot_keys": ORDER_DEPENDENT_QUERIES,
    "restarts": STREAMING_QUERIES,
}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir, tmp_path_factory):
    """Map scenarios to data directories. Order-independent jobs batch by file, so restarts need multiple part files."""
    part_files_dir = copy_as_part_files(
        awkward_dir, tmp_path_factory.mktemp("parts"), 3
    )
    return {
        **dict.fromkeys(QUERIES_BY_SCENARIO, awkward_dir),
        "sample": sample_dir,
        "empty": empty_dir,
        "restarts": part_files_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since small queries spend most of their time in single-threaded planning."""
    conf_by_scenario = {
        "hot_keys": {HOT_KEY_ROWS.key: 40},
        "restarts": {
            REPLAY_BYTES_PER_CORE.key: BATCH_BYTES
            // spark.sparkContext.defaultParallelism
        },
    }

    def run_query(condition, name):
        return QUERIES[name](
            create_isolated_session(spark, conf_by_scenario.get(condition, {})),
            folders[condition],
        ).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["condition"], case["name"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "condition, name",
    [
        (scenario, name)
        for scenario, names in QUERIES_BY_SCENARIO.items()
        for name in names
    ],
)
def test_query_returns_expected_rows(results, folders, condition, name):
    actual = results[condition, name].result()
    if name in QUERIES_WITH_SQL:
        assert_same_rows(actual, run_sql(folders[condition], get_reference_sql(name)))
    else:
        assert actual.num_rows == (12 if name == "demand_backtest" else 0)
