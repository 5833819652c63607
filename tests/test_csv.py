"""Tests for CSV export and ingestion. All malformed files are synthetic."""

import csv
import io
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.errors import MalformedInput
from shelfrank.functions.text import split_csv_line
from shelfrank.plans.exports import export_csv
from shelfrank.plans.ingest import LogTables, load_dump
from shelfrank.schemas import (
    ADVERTISER_IDS_SCHEMA,
    CSV_OBJECTS_SCHEMA,
    PRODUCT_VIEWS_SCHEMA,
)
from shelfrank.sources.csv_files import read_csv, write_csv
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.table import Table
from shelfrank.sources.uploads import parse_lines, read_upload_folder
from tests.support import (
    NO_COALESCING,
    Stop,
    assert_rows,
    make_df,
    may,
    measured,
    collect_sorted_rows,
    settings,
    stop,
)

HEADER = "advertiser_id,product_id,date\n"
FIRST_UPLOAD = ("first", "product_views", None, HEADER + "A,p1,2023-05-01\nA,p1\n")
SECOND_UPLOAD = (
    "second",
    "product_views",
    None,
    HEADER + "A,p2,2023-05-02\nA,p2,soon\n",
)
SMALL_FILE_PARTITIONS = {"spark.sql.files.maxPartitionBytes": "4096"}
EDGE_CASE_STRINGS = [
    "".join(chars)
    for size in (1, 2, 3)
    for chars in product('a,"\\ \n\r\t#\x00\ufeff', repeat=size)
]


def write_csv_file(tmp_path, text, name="views.csv"):
    (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path / name)


@examples(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab,"\\ é\U0001f600'), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_csv_line_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = make_df(
        spark, "line string", [(line,) for line in buffer.getvalue().splitlines()]
    )
    assert [
        row[0] for row in lines_df.select(split_csv_line(F.col("line"))).collect()
    ] == records


def test_very_long_quoted_field_is_parsed(spark):
    lines_df = make_df(spark, "line string", [('a,"' + 'x"",' * 100_000 + '",b',)])
    assert lines_df.select(split_csv_line(F.col("line"))).first()[0] == [
        "a",
        'x",' * 100_000,
        "b",
    ]


def test_edge_case_strings_round_trip(spark, tmp_path):
    rows = [
        (text, text, may(1))
        for text in [*EDGE_CASE_STRINGS, "NA", "null", "007", "x" * 50_000]
    ] + [(None, None, None)]
    write_csv(make_df(spark, PRODUCT_VIEWS_SCHEMA, rows), str(tmp_path / "views"))
    assert_rows(
        read_csv(spark, str(tmp_path / "views"), PRODUCT_VIEWS_SCHEMA, multi_line=True),
        rows,
    )


def test_edge_case_strings_round_trip_in_single_column(spark, tmp_path):
    rows = [(text,) for text in [*EDGE_CASE_STRINGS, "advertiser_id"]]
    write_csv(make_df(spark, ADVERTISER_IDS_SCHEMA, rows), str(tmp_path / "ids"))
    assert_rows(
        read_csv(spark, str(tmp_path / "ids"), ADVERTISER_IDS_SCHEMA, multi_line=True),
        rows,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_columns_resolve_by_name_and_ids_remain_strings(spark, tmp_path, line_end):
    lines = [
        ",date,advertiser_id,product_id",
        "0,2023-05-01,A,001234",
        "1,2023-05-02 10:11:12,A,12e345",
        '2,,A,""',
    ]
    path = write_csv_file(tmp_path, line_end.join(lines))
    expected = [("A", "001234", may(1)), ("A", "12e345", may(2)), ("A", None, None)]
    assert_rows(read_csv(spark, path, PRODUCT_VIEWS_SCHEMA), expected)


def test_malformed_date_fails_the_read(spark, tmp_path):
    with pytest.raises(Exception, match="malformed date: 2023-5-7"):
        read_csv(
            spark,
            write_csv_file(tmp_path, HEADER + "A,p1,2023-5-7\n"),
            PRODUCT_VIEWS_SCHEMA,
        ).collect()


def test_missing_column_fails_the_read(spark, tmp_path):
    with pytest.raises(MalformedInput, match="date"):
        read_csv(
            spark,
            write_csv_file(tmp_path, "advertiser_id,product_id\nA,p1\n"),
            PRODUCT_VIEWS_SCHEMA,
        )


def test_mismatched_headers_fail_the_read(spark, tmp_path):
    write_csv_file(tmp_path, HEADER + "A,p1,2023-05-01\n")
    write_csv_file(
        tmp_path, "product_id,advertiser_id,date\np1,A,2023-05-01\n", "swapped.csv"
    )
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), PRODUCT_VIEWS_SCHEMA).collect()


def test_export_is_globally_sorted_and_overwrites_previous_output(
    spark, awkward, tmp_path
):
    export_csv(awkward, str(tmp_path))
    with settings(spark, NO_COALESCING):
        export_csv(awkward, str(tmp_path))
    files = sorted(tmp_path.glob("product_views.csv/*.csv"))
    dates = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == PRODUCT_VIEWS_SCHEMA.names
        dates += [record[2] or "null" for record in records]
    assert len(files) > 1
    assert len(dates) == awkward["product_views"].count()
    assert dates == sorted(dates)


@pytest.mark.parametrize(
    "stopped_at", ["ledger", "product_views", "ads_views", "quarantine"]
)
def test_files_are_loaded_exactly_once_after_failure_at_any_step(
    spark, tmp_path, monkeypatch, stopped_at
):
    tables = LogTables(spark, str(tmp_path))
    monkeypatch.setattr(
        tables.logs.get(stopped_at) or getattr(tables, stopped_at), "append", stop
    )
    with pytest.raises(Stop):
        tables.load(make_df(spark, CSV_OBJECTS_SCHEMA, [FIRST_UPLOAD]))

    tables = LogTables(spark, str(tmp_path))
    tables.load(make_df(spark, CSV_OBJECTS_SCHEMA, [FIRST_UPLOAD, SECOND_UPLOAD]))
    assert_rows(
        Inputs(spark, str(tmp_path))["product_views"],
        [("A", "p1", may(1)), ("A", "p2", may(2))],
    )
    assert_rows(
        tables.quarantine.read().drop("dataset"),
        [("first", 3, "A,p1", "field_count"), ("second", 3, "A,p2,soon", "bad_date")],
    )


def test_strict_load_with_a_malformed_date_loads_nothing(spark, tmp_path):
    tables = LogTables(spark, str(tmp_path))
    files_df = make_df(spark, CSV_OBJECTS_SCHEMA, [FIRST_UPLOAD, SECOND_UPLOAD])
    with pytest.raises(MalformedInput, match="second, line 3"):
        tables.load(files_df, strict=True)
    assert tables.logs["product_views"].read().isEmpty()
    for _ in range(2):
        tables.load(files_df)
        assert tables.logs["product_views"].read().count() == 2


def test_header_only_file_is_marked_as_processed(spark, tmp_path):
    tables = LogTables(spark, str(tmp_path))
    tables.load(make_df(spark, CSV_OBJECTS_SCHEMA, [(*FIRST_UPLOAD[:3], HEADER)]))
    tables.load(make_df(spark, CSV_OBJECTS_SCHEMA, [FIRST_UPLOAD]))
    assert tables.logs["product_views"].read().isEmpty()


def test_large_file_is_split_across_partitions(spark, tmp_path):
    path = write_csv_file(
        tmp_path,
        "," + HEADER + "".join(f'{n},A,"p,{n}",2023-05-01\n' for n in range(1000)),
    )
    with settings(spark, SMALL_FILE_PARTITIONS):
        views_df = read_csv(spark, path, PRODUCT_VIEWS_SCHEMA)
        assert views_df.select(F.spark_partition_id()).distinct().count() > 4
        assert_rows(views_df, [("A", f"p,{n}", may(1)) for n in range(1000)])


def test_chunked_upload_read_preserves_lines_and_line_numbers(spark, tmp_path):
    suffixes = ["2023-05-01,A\n", "soon,A\r\n", "\n\n", ',"A"\r\n']
    body = "product_id,date,advertiser_id\r\n" + "".join(
        f"p{n},{suffixes[n % 4]}" for n in range(2000)
    )
    contents = {"product_views.csv": body, "ads_views.csv": body, "other.csv": HEADER}
    for name, text in contents.items():
        write_csv_file(tmp_path, text, name)
    files = [
        (name, name.removesuffix(".csv").replace("other", ""), None, text)
        for name, text in contents.items()
    ]
    expected_df = parse_lines(make_df(spark, CSV_OBJECTS_SCHEMA, files)).drop(
        "object_key", "uploaded_at"
    )
    with settings(spark, SMALL_FILE_PARTITIONS):
        chunked_df = read_upload_folder(spark, str(tmp_path))
    assert len(chunked_df.inputFiles()) > 10
    assert_rows(
        parse_lines(chunked_df).drop("object_key", "uploaded_at"),
        collect_sorted_rows(expected_df),
    )


def test_new_dump_overwrites_previous_load_unless_malformed(spark, tmp_path):
    def load(text):
        return load_dump(
            spark,
            write_csv_file(tmp_path, text),
            "product_views",
            str(tmp_path / "tables"),
        )

    assert_rows(load(FIRST_UPLOAD[3]), [("A", "p1", may(1))])
    load(SECOND_UPLOAD[3] + "NA,007,\n")
    for malformed_csv in ("", "advertiser_id\nA\n"):
        with pytest.raises(MalformedInput):
            load(malformed_csv)
    assert_rows(
        Inputs(spark, str(tmp_path / "tables"))["product_views"],
        [("A", "p2", may(2)), ("NA", "007", None)],
    )


def test_dump_is_loaded_without_copying_or_shuffling_its_lines(spark, tmp_path):
    path = write_csv_file(
        tmp_path,
        HEADER + "".join(f"A,p{n},2023-05-01\n" for n in range(2000)) + "\nA,p,soon\n",
    )
    with settings(spark, SMALL_FILE_PARTITIONS), measured(spark) as metrics:
        loaded_df = load_dump(spark, path, "product_views", str(tmp_path / "tables"))
    assert metrics.shuffled_rows < 200 and metrics.written_rows < 2200
    assert_rows(loaded_df, [("A", f"p{n}", may(1)) for n in range(2000)])
    quarantine_df = Table.find(
        spark, str(tmp_path / "tables" / "product_views-quarantine")
    ).read()
    assert_rows(
        quarantine_df.select("line_number", "raw_text", "reason"),
        [(2003, "A,p,soon", "bad_date")],
    )
