"""Batch and streaming readers for a folder of input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.events import union_log_events
from shelfrank.schemas import TABLE_SCHEMAS, conform_to_schema
from shelfrank.sources.csv_files import read_csv
from shelfrank.sources.files import Folder
from shelfrank.sources.table import Table


@dataclass(frozen=True)
class Inputs:
    """Reader for the tables at ``<folder>/<name>.<file_format>``, each with a fixed schema.

    A table is a single file or a folder of files. Logs partitioned into ``date=.../`` folders are pruned to
    the dates a job needs. A ``Table`` at ``<folder>/<name>``, such as the store or an ingested log,
    takes precedence, so one job's output can be the next job's input. Set ``multi_line`` for CSV files whose
    fields may contain line breaks.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    multi_line: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table with the given name."""
        schema = TABLE_SCHEMAS[name]
        path = f"{self.folder}/{name}.{self.file_format}"
        if table := Table.find(self.spark, f"{self.folder}/{name}"):
            return conform_to_schema(table.read(), schema)
        if self.file_format == "csv":
            return read_csv(self.spark, path, schema, self.multi_line)
        return (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .load(path)
            .select(schema.names)
        )

    def events(self) -> DataFrame:
        """Return the union of the product view and ad logs as a single events DataFrame."""
        return union_log_events(self["product_views"], self["ads_views"])

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a Parquet or ORC table as a stream that picks up new files."""
        if self.file_format == "csv":
            raise ValueError(
                "CSV is streamed as uploads, since each file brings its own header"
            )
        schema = TABLE_SCHEMAS[name]
        # By default, Spark ignores files with a timestamp more than a week older than the latest file's.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = (
            self.spark.readStream.format(self.file_format)
            .schema(schema)
            .options(**options)
        )
        relative_path = f"{name}.{self.file_format}"
        if Folder(self.spark, self.folder).is_file(relative_path):
            # The file stream source rejects a path to a single file, but accepts a glob that matches it.
            relative_path = f"{{{relative_path}}}"
        return reader.load(f"{self.folder}/{relative_path}").select(schema.names)
