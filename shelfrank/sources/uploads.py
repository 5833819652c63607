"""Parsing and validation of uploaded CSV files, each with its own header and possibly malformed data.

An *upload* is a row of ``object_key``, ``dataset``, ``uploaded_at`` and ``body``, the full file content.
Lines end in LF or CRLF. The first line is the header, and each subsequent non-empty line is one record. Files on
disk can be too large for a single value, so ``read_upload_folder`` returns one row per line instead. The parsing
functions accept either form.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfrank.errors import MalformedInput
from shelfrank.functions.dates import try_parse_date
from shelfrank.functions.text import split_csv_line
from shelfrank.functions.windows import partition_window
from shelfrank.operators.skew import join_lookup
from shelfrank.schemas import (
    ADS_VIEWS_SCHEMA,
    LOG_SCHEMAS,
    LONG,
    RUN_INPUT_SCHEMAS,
    TEXT,
    build_schema,
)
from shelfrank.workspace import materialize

STATUS_OK = "ok"
QUARANTINE_SCHEMA = build_schema(
    object_key=TEXT, dataset=TEXT, line_number=LONG, raw_text=TEXT, reason=TEXT
)
PARSED_LINES_SCHEMA = StructType(
    [*QUARANTINE_SCHEMA[:-1], StructField("status", TEXT), *ADS_VIEWS_SCHEMA]
)

_LINE_END_PATTERN = r"\r?\n"
_LINES_PER_BLOCK = 2_000


def read_upload_folder(
    spark: SparkSession,
    path: str,
    since: date | None = None,
    dataset: str | None = None,
    copy: bool = True,
) -> DataFrame:
    """Recursively read the ``*.csv`` files at ``path``, returning one row per line.

    Unless given, ``dataset`` is inferred from the prefix of the file name or its parent folder name.

    Large files are read in blocks by parallel tasks. Per-block metadata then supplies each line's index in the
    file and the header layout. Files last modified before ``since`` are skipped, so a nightly load does not
    scan the full history.

    Lines are first materialized to scratch space. With ``copy=False`` they are read in place, so neither the files
    nor the session's file split settings may change while the result is in use.
    """
    reader = spark.read.format("text").options(
        recursiveFileLookup="true", pathGlobFilter="*.csv", lineSep="\n"
    )
    if since:
        reader = reader.option("modifiedAfter", f"{since - timedelta(1)}T23:59:59")
    inferred_dataset = F.regexp_extract(
        "object_key", f".*/({'|'.join(RUN_INPUT_SCHEMAS)})[^/]*(?:/[^/]*)?$", 1
    )
    text = F.col("value")
    raw_lines = reader.load(path).select(
        F.col("_metadata.file_path").alias("object_key"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("uploaded_at"),
        F.monotonically_increasing_id().alias("position"),
        F.when(text.endswith("\r"), F.regexp_replace(text, r"\r\z", ""))
        .otherwise(text)
        .alias("raw_text"),
    )
    lines = materialize(raw_lines, "csv-lines") if copy else raw_lines
    file_window = partition_window("object_key").orderBy("block")
    # Aggregating strings forces a sort-based aggregation, so only search each file's first block for the header.
    header = F.concat(F.min_by("raw_text", "position"), F.lit("\n")).alias("body")
    headers = lines.where(F.col("block") == 0).groupBy("object_key").agg(header)
    blocks = (
        lines.groupBy("object_key", "block")
        .agg(F.count("*").alias("lines"), F.min("position").alias("first"))
        .join(headers, "object_key")
        .select(
            "object_key",
            "block",
            (F.lit(dataset) if dataset else inferred_dataset).alias("dataset"),
            "body",
            (F.sum("lines").over(file_window) - F.col("lines") - F.col("first")).alias(
                "shift"
            ),
        )
    )
    block_metadata = materialize(_with_header_layout(blocks).drop("body"), "blocks")
    # Broadcast to avoid shuffling the lines. One row per block is no more than the driver holds to plan the scan.
    enriched_lines = lines.join(F.broadcast(block_metadata), ["object_key", "block"])
    return enriched_lines.withColumn("index", F.col("position") + F.col("shift")).drop(
        "block", "position", "shift"
    )


def filter_log_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that belong to either log dataset."""
    return uploads.where(F.col("dataset").isin(*LOG_SCHEMAS))


def is_record() -> Column:
    """Return a predicate for lines that must be accepted or rejected: non-empty data lines and invalid headers."""
    return F.when(F.col("index") > 0, F.col("raw_text") != "").otherwise(
        F.isnotnull("file_problem")
    )


def split_lines(uploads: DataFrame) -> DataFrame:
    """Return one row per data line with its fields as strings, plus one for the header of each invalid file.

    ``file_problem`` is the file-level error, and ``fits_header`` indicates whether the line's field count matches
    the header's. Whole-file uploads are repartitioned into blocks of lines so that large files are parsed in parallel.
    """
    if "body" in uploads.columns:
        lines = _with_header_layout(uploads).select(
            "*",
            F.posexplode(F.split("body", _LINE_END_PATTERN)).alias("index", "raw_text"),
        )
        block_id = F.floor(F.col("index") / _LINES_PER_BLOCK)
        lines = (
            lines.drop("body").where(is_record()).repartition("object_key", block_id)
        )
    else:
        lines = uploads.where(is_record())
    return _with_column_evaluated_once(
        lines, "fields", split_csv_line(F.col("raw_text"))
    ).select(
        "object_key",
        "dataset",
        "uploaded_at",
        (F.col("index") + 1).alias("line_number"),
        "raw_text",
        "file_problem",
        (F.size("fields") == F.col("width")).alias("fits_header"),
        *[
            F.nullif(F.get("fields", F.col(f"{name}_at")), F.lit("")).alias(name)
            for name in ADS_VIEWS_SCHEMA.names
        ],
    )


def parse_lines(uploads: DataFrame) -> DataFrame:
    """Return the output of ``split_lines`` with a ``status`` column and typed values for ``ok`` lines.

    In order of precedence, error statuses are the file-level error (``empty``, ``unknown_dataset``,
    ``missing_column``), ``field_count``, and ``bad_date`` for a log line whose date is present but invalid.
    """
    status = F.coalesce(
        "file_problem",
        F.when(~F.col("fits_header"), "field_count")
        .when(
            F.col("dataset").isin(*LOG_SCHEMAS) & F.isnotnull("date") & F.isnull("day"),
            "bad_date",
        )
        .otherwise(STATUS_OK),
    )
    columns = {name: F.col(name) for name in ADS_VIEWS_SCHEMA.names} | {
        "date": F.col("day")
    }
    for name, column in columns.items():
        datasets = [
            dataset
            for dataset, schema in RUN_INPUT_SCHEMAS.items()
            if name in schema.names
        ]
        columns[name] = F.when(
            (F.col("status") == STATUS_OK) & F.col("dataset").isin(datasets), column
        )
    lines = _with_column_evaluated_once(
        split_lines(uploads), "day", try_parse_date(F.col("date"))
    ).withColumn("status", status)
    return lines.withColumns(columns).drop("file_problem", "fits_header", "day")


def get_accepted_rows(lines: DataFrame, dataset: str) -> DataFrame:
    """Return the valid parsed lines of a dataset, with that dataset's columns and ``object_key``."""
    valid_lines = lines.where(
        (F.col("status") == STATUS_OK) & (F.col("dataset") == dataset)
    )
    return valid_lines.select(*RUN_INPUT_SCHEMAS[dataset].names, "object_key")


def get_rejected_rows(lines: DataFrame) -> DataFrame:
    """Return the invalid parsed lines as quarantine rows. Line number 1 indicates a file-level error."""
    return (
        lines.where(F.col("status") != STATUS_OK)
        .withColumnRenamed("status", "reason")
        .select(QUARANTINE_SCHEMA.names)
    )


def require_valid_dates(lines: DataFrame) -> None:
    """Raise ``MalformedInput`` if a parsed line has a malformed date."""
    bad_line = lines.where(F.col("status") == "bad_date").first()
    if bad_line is not None:
        raise MalformedInput(
            f"malformed date in {bad_line.object_key}, line {bad_line.line_number}: {bad_line.raw_text}"
        )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each file's validation result, line counts, leaked index column flag and the file it duplicates, if any.

    Duplicates are detected by SHA-256 digest, so the comparison does not shuffle file contents.
    """
    files = materialize(
        uploads.withColumn("header", _parse_header()).select(
            "object_key",
            "dataset",
            F.sha2("body", 256).alias("digest"),
            F.col("body").startswith(",").alias("has_index"),
            _detect_file_error().alias("file_problem"),
        ),
        "uploads",
    )
    duplicate_groups = (
        files.groupBy("dataset", "digest")
        .agg(F.min("object_key").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    line_counts = (
        split_lines(uploads)
        .where(F.col("line_number") > 1)
        .groupBy("object_key")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(~F.col("fits_header") | _has_malformed_date()).alias(
                "bad_lines"
            ),
        )
    )
    verdict = F.coalesce(
        "file_problem", F.when(F.col("bad_lines") > 0, "bad_lines"), F.lit(STATUS_OK)
    )
    return (
        join_lookup(files, duplicate_groups, ["dataset", "digest"], "left")
        .join(line_counts, "object_key", "left")
        .select(
            "object_key",
            F.zeroifnull("data_lines").alias("data_lines"),
            F.zeroifnull("bad_lines").alias("bad_lines"),
            "has_index",
            verdict.alias("verdict"),
            F.nullif("original", "object_key").alias("copy_of"),
        )
    )


def _with_column_evaluated_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column, evaluated once. A plain projection would be recomputed by each filter referencing it."""
    return df.withColumn(name, column).withColumn(name, F.explode(F.array(name)))


def _with_header_layout(files: DataFrame) -> DataFrame:
    """Parse each header once and add the file-level error, field count and column positions."""
    column_positions = {
        f"{name}_at": F.array_position("header", name).cast("int") - 1
        for name in ADS_VIEWS_SCHEMA.names
    }
    layout = {
        "file_problem": _detect_file_error(),
        "width": F.size("header"),
        **column_positions,
    }
    return (
        files.withColumn("header", _parse_header()).withColumns(layout).drop("header")
    )


def _parse_header() -> Column:
    return split_csv_line(F.split("body", _LINE_END_PATTERN, 2)[0])


def _detect_file_error() -> Column:
    error = F.when(F.col("body") == "", "empty").when(
        ~F.col("dataset").isin(*RUN_INPUT_SCHEMAS), "unknown_dataset"
    )
    for dataset, schema in RUN_INPUT_SCHEMAS.items():
        has_missing_columns = F.size(F.array_except(F.lit(schema.names), "header")) > 0
        error = error.when(
            (F.col("dataset") == dataset) & has_missing_columns, "missing_column"
        )
    return error


def _has_malformed_date() -> Column:
    return F.col("date").isNotNull() & try_parse_date(F.col("date")).isNull()
