"""Streams give the batch result, in any order of arrival and wherever they are stopped."""

import os
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.queries import streams, streams_sql
from shelfrank.sources.files import Folder
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.table import Table
from shelfrank.streaming import rankings
from shelfrank.streaming.rankings import daily_leaders
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_rows,
    may,
    repeated,
    write_tables,
)

STREAMING_TABLES = ("product_views", "ads_views", "csv_objects", "api_requests")
JOBS = [
    streams.active_ad_events,
    streams.upload_tally,
    streams.daily_leaders,
    streams.published_rankings,
    streams.sliding_ctr,
    streams.clicks_with_views,
    streams.product_registry,
    streams.request_health,
    streams.request_sessions,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stops_around_a_commit_and_empty_batches_neither_lose_nor_double_rows(
    spark, tmp_path, monkeypatch, job
):
    tables = generate_edge_case_tables(seed=1)
    output = str(tmp_path / "output")
    arrivals = {
        name: random.Random(0).sample(tables[name], len(tables[name]))
        for name in STREAMING_TABLES
    }
    folder = write_tables(
        tmp_path / "inputs",
        **{name: tables[name] for name in tables if name not in STREAMING_TABLES},
    )
    create_once = Folder.create_once

    def arrive(part):
        write_tables(folder, **{name: rows[part::3] for name, rows in arrivals.items()})

    def run_until_stop(commit_first):
        def stopping(*arguments):
            if commit_first:
                create_once(*arguments)
            raise Stop

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(Folder, "create_once", stopping)
            job(spark, folder, output=output)

    arrive(0)
    job(spark, folder, output=output)
    arrive(1)
    run_until_stop(commit_first=False)
    run_until_stop(commit_first=True)
    arrive(2)
    job(spark, folder, output=output)
    write_tables(folder, **dict.fromkeys(STREAMING_TABLES, []))
    assert_matches_sql(
        job(spark, folder, output=output),
        getattr(streams_sql, job.__name__.upper()),
        folder,
    )


def test_displaced_product_returns_to_a_running_board_with_its_full_count(
    spark, tmp_path
):
    folder = write_tables(tmp_path / "inputs", product_views=[])
    job = daily_leaders(
        Inputs(spark, folder).stream("product_views"), str(tmp_path / "board"), k=1
    )
    query = job.start("50 milliseconds")
    try:
        for product, views, leader in [
            ("p1", 2, ("p1", 2)),
            ("p2", 3, ("p2", 3)),
            ("p1", 2, ("p1", 4)),
        ]:
            write_tables(folder, product_views=repeated(("A", product, may(1), views)))
            # The first wait may be ended by a listing that began before the file was there.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows(job.table.read(), [(may(1), "A", *leader, 1)])
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_request_joins_two_sessions_across_midnight(spark, tmp_path):
    start = datetime(2023, 5, 1, 23, 40)
    gap = timedelta(minutes=30)
    output = str(tmp_path / "sessions")
    just_too_late = start + 3 * gap + timedelta(microseconds=1)

    def sessions_after(*requests):
        rows = [(number, time, "history", "A", None) for number, time in requests]
        return streams.request_sessions(
            spark, write_tables(tmp_path / "inputs", api_requests=rows), output
        )

    assert (
        sessions_after((1, start), (2, start + 2 * gap), (3, just_too_late)).count()
        == 3
    )
    joined = [("A", start, start + 2 * gap, 3), ("A", just_too_late, just_too_late, 1)]
    assert_rows(sessions_after((4, start + gap)), joined)
    assert_rows(sessions_after((1, start)), joined)


def test_log_that_is_laid_out_by_date_streams_with_its_dates(
    spark, awkward, awkward_dir, tmp_path
):
    awkward["product_views"].write.partitionBy("date").parquet(
        str(tmp_path / "product_views.parquet")
    )
    views = Inputs(spark, str(tmp_path)).stream("product_views", files_per_batch=12)
    job = daily_leaders(views, str(tmp_path / "board"))
    assert_matches_sql(job.catch_up(), streams_sql.DAILY_LEADERS, awkward_dir)
    assert job.table.version().marks == {"stream": 1}


def test_single_file_can_be_streamed(spark, sample_data):
    folder = str(sample_data / "sf0.001")
    assert_matches_sql(
        streams.request_health(spark, folder), streams_sql.REQUEST_HEALTH, folder
    )


def test_file_with_an_old_time_stamp_is_not_skipped(spark, tmp_path):
    folder = write_tables(tmp_path, product_views=[("A", "p1", may(2))])
    output = str(tmp_path / "registry")
    streams.product_registry(spark, folder, output)
    write_tables(folder, product_views=[("A", "p1", may(1))])
    os.utime(tmp_path / "product_views.parquet/part-1.parquet", (1e9, 1e9))
    assert_rows(
        streams.product_registry(spark, folder, output),
        [("A", "p1", may(1), may(2), 2, 2)],
    )


def test_batch_of_one_advertiser_ranks_only_that_advertiser(
    spark, tmp_path, monkeypatch
):
    advertisers = [(f"A{number}",) for number in range(50)]
    output = str(tmp_path / "store")
    ranked = []
    views = [(*advertiser, "p2", may(20)) for advertiser in advertisers]
    folder = write_tables(
        tmp_path / "inputs",
        advertiser_ids=advertisers,
        product_views=views,
        ads_views=[],
    )
    streams.published_rankings(spark, folder, output=output)
    rank_both = rankings.rank_both

    def watched(counts, k):
        ranked.extend(counts.select("advertiser_id", "product_id").collect())
        return rank_both(counts, k)

    monkeypatch.setattr(rankings, "rank_both", watched)
    write_tables(folder, product_views=[("A7", "p1", may(20))])
    assert streams.published_rankings(spark, folder, output=output).count() == 51
    assert sorted(ranked) == [("A7", "p1"), ("A7", "p2")]


def test_registry_opens_only_the_dates_of_the_changed_products(
    spark, tmp_path, monkeypatch
):
    folder = write_tables(
        tmp_path, product_views=[("A", f"p{day}", may(day)) for day in range(1, 9)]
    )
    output = str(tmp_path / "registry")
    opened = []
    read = Table.read
    streams.product_registry(spark, folder, output)

    def watched(table, partitions=None, version=None):
        opened.append(partitions and sorted(partitions))
        return read(table, partitions, version)

    monkeypatch.setattr(Table, "read", watched)
    write_tables(folder, product_views=[("A", "p3", may(20))])
    assert streams.product_registry(spark, folder, output).count() == 8
    *by_the_batch, _ = opened
    assert by_the_batch == [["2023-05-03", "2023-05-20"]] * 2


def test_event_at_the_end_of_the_calendar_lies_in_all_its_windows(spark, tmp_path):
    for impressions in (1, 2):
        folder = write_tables(
            tmp_path, ads_views=[("A", "p1", "impression", date(9999, 12, 20))]
        )
        windows = streams.sliding_ctr(spark, folder, output=str(tmp_path / "windows"))
        assert_rows(windows.groupBy("impressions").count(), [(impressions, 31)])
