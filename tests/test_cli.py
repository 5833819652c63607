"""End-to-end CLI tests, from CSV ingestion to recommendation lookup."""

import json
import os

import pytest

from shelfrank import cli
from shelfrank.sources.table import Table
from tests.support import assert_rows, may, stop

FILES = {
    "advertiser_ids.csv": "advertiser_id\nA\n",
    "product_views.csv": ",advertiser_id,product_id,date\n0,A,007,2023-05-30\n1,A,p2,2023-05-31\n2,B,p3,2023-05-31\n",
    "ads_views.csv": "advertiser_id,product_id,type,date\nA,p2,impression,2023-05-31\n",
}
EXPECTED_RECOMMENDATIONS = [
    (may(31), "A", "007", 1, "top_products"),
    (may(31), "A", "p2", 2, "top_products"),
    (may(31), "A", "p2", 1, "top_ctr"),
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "in").mkdir()
    for name, text in FILES.items():
        (tmp_path / "in" / name).write_text(text)
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: Table.find(spark, str(tmp_path / name)).read()


def test_daily_run_then_lookups(run, capsys):
    assert (
        run("daily --inputs ~/in --format csv --store ~/store --run-date 2023-05-31")
        == 0
    )
    assert run("lookup --store ~/store --advertiser A --model top_products") == 0
    recommendations = [
        json.loads(line) for line in capsys.readouterr().out.splitlines()
    ]
    assert recommendations == [
        {"product_id": "007", "ranking": 1},
        {"product_id": "p2", "ranking": 2},
    ]
    assert run("history --store ~/store --advertiser B") == cli.EXIT_NOT_FOUND
    assert "no recent list for 'B'" in capsys.readouterr().err


def test_missing_store_exits_with_failure_instead_of_not_found(run, capsys):
    assert (
        run("lookup --store ~/nowhere --advertiser A --model top_ctr")
        == cli.EXIT_FAILED
    )
    assert "there is no store" in capsys.readouterr().err


def test_daily_run_and_ingest_read_upload_directory(run, table):
    assert (
        run(
            "daily-from-csv --uploads ~/in --store ~/store --quarantine ~/bad --run-date 2023-05-31 --strict"
        )
        == 0
    )
    assert_rows(table("store"), EXPECTED_RECOMMENDATIONS)
    assert run("ingest-csv --uploads ~/in --output ~/logs") == 0
    assert table("logs/product_views").count() == 3


def test_exported_csv_can_be_ingested(run, table):
    assert run("export-csv --inputs ~/in --format csv --output ~/exported") == 0
    assert run("ingest-csv --uploads ~/exported --output ~/logs") == 0
    assert (table("logs/product_views").count(), table("logs/ads_views").count()) == (
        3,
        1,
    )


def test_reversed_range_and_missing_inputs_are_errors(run):
    with pytest.raises(SystemExit):
        run(
            "backfill --inputs ~/in --store ~/store --first 2023-05-31 --last 2023-05-01"
        )
    assert (
        run("daily --inputs ~/nowhere --store ~/store --run-date 2023-05-31")
        == cli.EXIT_FAILED
    )


def test_runs_builtin_query_by_name(spark, run, awkward_dir, tmp_path):
    assert (
        run(
            f"query --name store_steps.latest_date --data {awkward_dir} --output ~/latest"
        )
        == 0
    )
    assert_rows(spark.read.parquet(str(tmp_path / "latest")), [(may(31),)])
    assert (
        run(f"query --name store_steps.nothing --data {awkward_dir}") == cli.EXIT_FAILED
    )


def test_builtin_query_accepts_only_supported_date_options(
    spark, run, awkward_dir, tmp_path
):
    assert (
        run(
            f"query --name rankings.top_ctr --data {awkward_dir} --run-date 2023-05-20 --output ~/lists"
        )
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "lists")).select("date").distinct(),
        [(may(20),)],
    )
    assert (
        run(
            f"query --name rankings.best_ctr --data {awkward_dir} --run-date 2023-05-20"
        )
        == cli.EXIT_FAILED
    )


def test_ingest_skips_files_modified_before_since_date(run, table, tmp_path):
    os.utime(tmp_path / "in/ads_views.csv", (1e9, 1e9))
    assert run("ingest-csv --uploads ~/in --output ~/logs --since 2023-05-01") == 0
    assert (table("logs/product_views").count(), table("logs/ads_views").count()) == (
        3,
        0,
    )


def test_queries_are_listed_without_a_session(monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", stop)
    assert cli.main(["list-queries"]) == 0
    assert "rankings.top_ctr: The click-through model" in capsys.readouterr().out


def test_loads_csv_dump_and_rolls_back_publish(run, table):
    assert (
        run(
            "load-csv-dump --file ~/in/ads_views.csv --dataset ads_views --output ~/logs"
        )
        == 0
    )
    assert_rows(table("logs/ads_views"), [("A", "p2", "impression", may(31))])
    for day in (30, 31):
        assert (
            run(
                f"daily --inputs ~/in --format csv --multi-line --store ~/store --run-date 2023-05-{day}"
            )
            == 0
        )
    assert run("rollback --store ~/store --version 2") == 0
    assert_rows(table("store"), EXPECTED_RECOMMENDATIONS)
