"""Helpers for building small tables and comparing results."""

import random
from contextlib import contextmanager
from datetime import date
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.schemas import TABLE_SCHEMAS


class Stop(Exception):
    """Raised to simulate a job being killed."""


def may(day):
    return date(2023, 5, day)


def june(day):
    return date(2023, 6, day)


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(input_dir, **tables):
    """Append one Parquet file to each named table under ``input_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = Path(input_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_file = table_dir / f"_part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(TABLE_SCHEMAS[name], rows), temp_file)
        temp_file.rename(table_dir / temp_file.name.lstrip("_"))
    return str(input_dir)


def generate_shuffled_views(num_advertisers, num_products, days):
    """Generate one synthetic view per advertiser, product and day of May, with hashed IDs, in random order."""
    hashes = [
        sha256(str(i).encode()).hexdigest()
        for i in range(num_advertisers * num_products)
    ]
    rows = [
        (hashes[i // num_products][:20], digest[-6:], may(day + 1))
        for i, digest in enumerate(hashes)
        for day in range(days)
    ]
    return random.Random(0).sample(rows, len(rows))


def repeated(*rows):
    """Expand each ``(*values, count)`` row into ``count`` copies of ``values``."""
    return [row[:-1] for row in rows for _ in range(row[-1])]


def sort_rows(rows):
    def sort_key(row):
        return [
            (value is None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df):
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df, expected, rel=1e-9):
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    if actual != expected:
        for actual_row, expected_row in zip(actual, expected):
            assert actual_row == tuple(
                pytest.approx(x, rel=rel) if isinstance(x, float) else x
                for x in expected_row
            )
        assert len(actual) == len(expected)


def run_sql(sql, input_dir):
    """Run a DuckDB query over the Parquet tables in ``input_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        connection.sql(f"CREATE TABLE result AS {sql}")
        columns = [row[0] for row in connection.sql("DESCRIBE result").fetchall()]
        return columns, connection.sql("FROM result").fetchall()


def assert_matches_sql(df, sql, input_dir):
    columns, rows = run_sql(sql, input_dir)
    assert df.columns == columns
    assert rows, "an empty result would prove nothing"
    assert_rows(df, rows)


def fail_on_evaluation(df):
    """Return ``df`` with a ``product_id`` column that raises an error when evaluated."""
    return df.withColumn(
        "product_id", F.concat("product_id", F.raise_error(F.lit("lost on the way")))
    )


def stop(*args, **kwargs):
    raise Stop


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured(spark):
    """Yield shuffle, output and peak task memory metrics for the enclosed jobs, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    as_list = spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_recent_stage_ids():
        context.listenerBus().waitUntilEmpty()
        recent_jobs = as_list(context.statusStore().jobsList(None).take(5))
        return [stage_id for job in recent_jobs for stage_id in as_list(job.stageIds())]

    first_stage_id = max(get_recent_stage_ids(), default=-1) + 1
    yield metrics
    stages = [
        context.statusStore().taskList(stage_id, 0, 10_000)
        for stage_id in range(first_stage_id, max(get_recent_stage_ids()) + 1)
    ]
    tasks = [
        task.taskMetrics().get()
        for stage in stages
        for task in as_list(stage)
        if task.status() == "SUCCESS"
    ]
    metrics.shuffled_rows = sum(
        task.shuffleWriteMetrics().recordsWritten() for task in tasks
    )
    metrics.shuffled_bytes = sum(
        task.shuffleWriteMetrics().bytesWritten() for task in tasks
    )
    metrics.written_rows = sum(task.outputMetrics().recordsWritten() for task in tasks)
    metrics.task_memory = max(task.peakExecutionMemory() for task in tasks)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
