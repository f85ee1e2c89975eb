"""The ``frostline`` CLI: run queries and streaming jobs, and inspect their output."""

import argparse
import inspect
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from threading import Event

from pyspark.sql import DataFrame

from frostline.functions.times import utc_now
from frostline.jobs.catalog import JOBS
from frostline.jobs.dashboard import PANELS, Dashboard
from frostline.jobs.serving import register_serving_views, serving_folder
from frostline.operators.panels import format_for_display
from frostline.plans.catalog import QUERIES
from frostline.session import build_session
from frostline.sources.formats import PUBLISHED_FORMATS
from frostline.streaming.deployment import Deployment


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="frostline", description="Cold-chain, order and stock analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--config",
        type=Path,
        required=True,
        help="TOML file with the topics and folders",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="new folder for the rows as Parquet; without it, a preview is shown",
    )

    subparsers.add_parser("list", help="list the queries and jobs").set_defaults(
        command=_list
    )

    query = subparsers.add_parser(
        "query", parents=[output_parser], help="run a query over a folder of tables"
    )
    query.add_argument("name", choices=QUERIES, metavar="QUERY")
    query.add_argument("--tables", required=True, help="folder with the input tables")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, such as as_of",
    )
    query.set_defaults(command=_query)

    run = subparsers.add_parser(
        "run", parents=[config_parser], help="run a streaming job"
    )
    run.add_argument("name", choices=JOBS, metavar="JOB")
    mode = run.add_mutually_exclusive_group()
    mode.add_argument(
        "--interval",
        default="0 seconds",
        help="least time between micro-batches, such as '5 seconds'",
    )
    mode.add_argument(
        "--once", action="store_true", help="process what has arrived and stop"
    )
    mode.add_argument(
        "--final",
        action="store_true",
        help="like --once for input that has ended: hold nothing back",
    )
    run.set_defaults(command=_run)

    result = subparsers.add_parser(
        "result",
        parents=[config_parser, output_parser],
        help="read what a job has written",
    )
    result.add_argument("name", choices=JOBS, metavar="JOB")
    result.set_defaults(command=_result)

    tail = subparsers.add_parser(
        "tail",
        parents=[config_parser, output_parser],
        help="read what was lately published",
    )
    tail.add_argument("topic", choices=PUBLISHED_FORMATS)
    tail.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the first day to read; by default today",
    )
    tail.set_defaults(command=_tail)

    dashboard = subparsers.add_parser(
        "dashboard", parents=[config_parser], help="refresh and show the dashboard"
    )
    dashboard.add_argument(
        "--as-of",
        type=_utc_wall_time,
        help="the moment to show, in ISO form; by default now",
    )
    dashboard.set_defaults(command=_dashboard)

    sql = subparsers.add_parser(
        "sql",
        parents=[config_parser, output_parser],
        help="run Spark SQL over the serving tables",
    )
    sql.add_argument("statement")
    sql.set_defaults(command=_sql)
    return parser


def _list(options: argparse.Namespace) -> None:
    for heading, entries in (("Queries", QUERIES), ("Jobs", JOBS)):
        print(heading)
        for name, function in entries.items():
            print(f"  {name:34} {function.__doc__.splitlines()[0].replace('``', '')}")


def _query(options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    parameters = _parse_query_parameters(query, options.set)
    _write_or_show(query(build_session(), options.tables, **parameters), options.output)


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.name](_load_deployment(options))
    if options.once or options.final:
        job.catch_up(final=options.final)
    else:
        job.run(options.interval, _install_stop_handlers())


def _result(options: argparse.Namespace) -> None:
    _write_or_show(
        JOBS[options.name](_load_deployment(options)).result(), options.output
    )


def _tail(options: argparse.Namespace) -> None:
    _write_or_show(
        _load_deployment(options).read(
            options.topic, options.since or utc_now().date()
        ),
        options.output,
    )


def _dashboard(options: argparse.Namespace) -> None:
    deployment = _load_deployment(options)
    dashboard = Dashboard(deployment.store("dashboard"))
    dashboard.refresh(serving_folder(deployment), options.as_of or utc_now())
    for name in PANELS:
        print(name)
        format_for_display(dashboard.panel(name)).show(truncate=False)


def _sql(options: argparse.Namespace) -> None:
    deployment = _load_deployment(options)
    register_serving_views(deployment.spark, serving_folder(deployment))
    _write_or_show(deployment.spark.sql(options.statement), options.output)


def _parse_query_parameters(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into query keyword arguments, converting each to the type of its default."""
    _, _, *optional_params = inspect.signature(query).parameters.values()
    param_types = {param.name: type(param.default) for param in optional_params}
    raw_values = {
        name: text
        for name, _, text in (assignment.partition("=") for assignment in assignments)
    }
    if unknown := raw_values.keys() - param_types.keys():
        raise SystemExit(
            f"{query.__name__} takes {list(param_types)}, not {sorted(unknown)}"
        )
    converters = {datetime: _utc_wall_time, date: date.fromisoformat, int: int}
    return {
        name: converters.get(param_types[name], str)(text)
        for name, text in raw_values.items()
    }


def _install_stop_handlers() -> Event:
    """Return an event set on SIGINT or SIGTERM. PySpark's default handler would break the call it interrupts."""
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event


def _load_deployment(options: argparse.Namespace) -> Deployment:
    return Deployment.from_toml(build_session(), options.config.read_text())


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)


def _utc_wall_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
