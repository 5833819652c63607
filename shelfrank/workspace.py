"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import re
import tempfile
import uuid
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfrank.errors import ShelfrankError
from shelfrank.session import session_defaults
from shelfrank.sources.files import Folder

# Without this setting, a written table's shuffle files remain until JVM garbage collection triggers cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    The setting is required wherever there are separate executors. Only a single-process session that names no
    folder gets a temporary one, which is removed when the process ends. The session itself is never changed.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise ShelfrankError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_get_temp_dir().name}"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path. An application's paths share a directory so they can be expired together."""
    return f"{shared_folder(spark)}/shelfrank/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage, so neither a second consumer nor a lost executor causes the logs to be read
    again. Unlike an RDD checkpoint, the table keeps column pruning and size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    return materialized_df


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files behind ``materialize`` results, which must not be read again. Ignore other DataFrames."""
    for table in tables:
        if path := _scratch_tables.pop(table, None):
            Folder(table.sparkSession, path).delete(".")


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shelfrank-", ignore_cleanup_errors=True)
