"""End-to-end CLI tests, from topic ingestion to dashboard output."""

import pytest

from frostline import cli
from frostline.jobs.catalog import JOBS
from frostline.plans.catalog import QUERIES
from tests.support import to_sorted_tuples


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_shows_all_queries_and_jobs_with_descriptions(capsys):
    cli.main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in entries] == [*QUERIES, *JOBS]


def test_query_writes_results_to_output_directory(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "units")
    cli.main(
        ["query", "units_by_vaccine", "--tables", awkward_dir, "--output", output_dir]
    )
    assert to_sorted_tuples(spark.read.parquet(output_dir)) == to_sorted_tuples(
        QUERIES["units_by_vaccine"](spark, awkward_dir)
    )


def test_query_accepts_only_known_parameters(spark, awkward_dir, capsys):
    cli.main(
        [
            "query",
            "ongoing_orders",
            "--tables",
            awkward_dir,
            "--set",
            "as_of=2030-01-01",
        ]
    )
    assert "|  0|" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="as_of"):
        cli.main(
            [
                "query",
                "ongoing_orders",
                "--tables",
                awkward_dir,
                "--set",
                "now=2030-01-01",
            ]
        )


def test_messages_reach_the_dashboard(broker, capsys):
    broker.reading(0, "van-7", temperature=11)
    broker.delivery(0, 4321)
    broker.order(1, 21)
    config_args = ["--config", str(broker.configuration)]
    cli.main(["run", "all_streams", "--final", *config_args])
    cli.main(["run", "serving_tables", "--once", *config_args])
    cli.main(["dashboard", "--as-of", "2024-03-12T09:00:05+01:00", *config_args])
    cli.main(["result", "all_streams", *config_args])
    cli.main(["tail", "inventory_updates", *config_args])
    cli.main(
        ["sql", "SELECT 'lowest', min(quantity) FROM inventory_updates", *config_args]
    )

    output = capsys.readouterr().out.replace(" ", "")
    for line in [
        "|van-7|11.0|NULL|NULL|WARNING|",
        "|1|4321|",
        "|1|21|",
        "|inventory_draws|1|1|0|",
        "|lowest|4300|",
    ]:
        assert line in output
    assert "|1|1|4300|" in output
