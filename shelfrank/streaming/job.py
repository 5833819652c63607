"""Write a stream to a table with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfrank.session import session_defaults
from shelfrank.sources.table import ProgressMarkers, Table
from shelfrank.workspace import new_scratch_path

# State is unbounded without a watermark, so keep it on disk with RocksDB unless the session overrides this.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: a source stream, a target table and a function that commits each micro-batch.

    Each batch is reduced by ``prepare`` and materialized to scratch space. ``apply`` receives the materialized
    batch and the progress markers to commit with it, and can read it repeatedly without recomputing streaming state.
    Stateless jobs that read each batch only once set ``prepare`` to None.

    The checkpoint is stored in the table's folder, so the two stay together and a job recreated with the same
    path resumes from it. Jobs that share a table need distinct names. Data replaced by a batch is cleaned up by
    ``Table.expire`` after the ``grace`` period, which lets readers finish.
    """

    stream: DataFrame
    table: Table
    apply: Callable[[DataFrame, ProgressMarkers], None]
    output_mode: str = "append"
    prepare: Callable[[DataFrame], DataFrame] | None = lambda batch_df: batch_df
    name: str = "stream"
    grace: timedelta = timedelta(hours=1)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"5 minutes"``). If omitted, stop once caught up."""
        spark = self.stream.sparkSession
        scratch_path = new_scratch_path(spark, "micro-batch")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Compute the batch even if it is already committed, since that is what persists the streaming state.
            if self.prepare:
                prepared_df = self.prepare(batch_df)
                prepared_df.write.parquet(scratch_path, mode="overwrite")
                batch_df = spark.read.schema(prepared_df.schema).parquet(scratch_path)
            self.apply(batch_df, {self.name: batch_id})
            self.table.expire(self.grace)

        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.table.create().path}/checkpoints/{self.name}",
            )
            .foreachBatch(process_batch)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        # A query copies the session config at startup, so the defaults only need to apply until then.
        with session_defaults(spark, _get_default_stream_conf(spark)):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the table's contents."""
        self.start().awaitTermination()
        return self.table.read()


def _get_default_stream_conf(spark: SparkSession) -> dict[str, str]:
    if not spark.sparkContext.master.startswith("local"):
        return _ROCKSDB_STATE_STORE_CONF
    # State partitions are never coalesced, and the default 200 state stores have no benefit in local mode.
    return _ROCKSDB_STATE_STORE_CONF | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
