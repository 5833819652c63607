"""Read and write CSV files with a common header, preserving string values exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfrank.errors import MalformedInput
from shelfrank.functions.dates import parse_date
from shelfrank.schemas import DATE, TEXT, conform_to_schema
from shelfrank.sources.files import require_replaceable

# Limit export file size, because a multiline CSV file is not splittable and is read by a single task.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # The default is NUL, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that have a header, no index, ISO dates and empty fields for nulls."""
    require_replaceable(rows.sparkSession, path)
    options = {
        **_CSV_OPTIONS,
        "emptyValue": "",
        "lineSep": "\n",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    rows.write.options(**options).mode("overwrite").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory as strings, match columns by header name and cast them to ``schema``.

    Index and other extra columns are dropped, and only empty fields are read as null. Malformed dates and
    mismatched headers fail the job; use ``sources.uploads`` to ingest such files permissively.

    By default each line is one record, so files can be split across tasks. Set ``multi_line`` to allow line
    breaks in quoted fields, which exports may contain; each file is then read by a single task.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multi_line, enforceSchema="false"
    )
    # Restore empty column names: Spark generates names like _c0, but validates against each file's raw header.
    header = [
        "" if name == f"_c{position}" else name
        for position, name in enumerate(reader.csv(path).columns)
    ]
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise MalformedInput(f"{path} lacks the columns {missing_columns}")
    raw_df = reader.schema(
        StructType([StructField(name, TEXT) for name in header])
    ).csv(path)
    date_columns = {
        field.name: parse_date(F.col(field.name))
        for field in schema
        if field.dataType == DATE
    }
    return conform_to_schema(raw_df.withColumns(date_columns), schema)
