"""Stage outputs: plain folders written by one task and read by downstream tasks or external systems."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from shelfrank.errors import NotReady
from shelfrank.sources.files import Folder, require_replaceable

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "ignoreNullFields": "false",
}
# By default, the JSON reader returns nulls for a row containing a string over 20 MB.
_READ_OPTIONS = {"maxStringLen": 2**31 - 1, "mode": "FAILFAST"}


def write_stage(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the stage output with ``rows`` as Parquet, ORC or JSON, and return a DataFrame that reads it back."""
    require_replaceable(rows.sparkSession, path)
    rows.write.format(file_format).options(**_WRITE_OPTIONS).mode("overwrite").save(
        path
    )
    return (
        rows.sparkSession.read.format(file_format)
        .options(**_READ_OPTIONS)
        .schema(rows.schema)
        .load(path)
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the output has a ``_SUCCESS`` marker, which Spark writes after the last data file."""
    return Folder(spark, path).exists("_SUCCESS")


def get_output_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the outputs' part file names. Spark generates new names on each write, so any rewrite changes the hash."""
    part_files = [
        name
        for path in paths
        for name in Folder(spark, path).children(".")
        if name.startswith("part-")
    ]
    return sha256("/".join(part_files).encode()).hexdigest()[:16]


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet stage output, raising ``NotReady`` if it is missing or incomplete."""
    if not is_complete(spark, path):
        raise NotReady(f"the stage output {path} is not complete")
    return spark.read.parquet(path)
