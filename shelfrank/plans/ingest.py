"""Ingestion of uploaded CSV logs into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shelfrank.errors import MalformedInput
from shelfrank.operators.merges import anti_join
from shelfrank.schemas import LOG_SCHEMAS, TEXT, create_empty_df, build_schema
from shelfrank.session import session_defaults
from shelfrank.sources import uploads as csv_uploads
from shelfrank.sources.table import Table


def load_dump(
    spark: SparkSession, csv_path: str, dataset: str, output_dir: str
) -> DataFrame:
    """Atomically overwrite the table ``<output_dir>/<dataset>`` from a full-history CSV file and return its rows.

    The file is split across tasks regardless of its size. Rejected lines overwrite the table
    ``<output_dir>/<dataset>-quarantine``; a file-level error raises ``MalformedInput``.

    Lines are neither copied nor shuffled: each task writes the dates in its own input split. Input that is not
    roughly sorted by date therefore produces many small files, which ``compact_small_files`` can compact.
    """
    table = Table(
        spark,
        f"{output_dir}/{dataset}",
        LOG_SCHEMAS[dataset],
        arrange=lambda df: df,
        codec="zstd",
    )
    quarantine = Table(
        spark,
        f"{output_dir}/{dataset}-quarantine",
        csv_uploads.QUARANTINE_SCHEMA,
        partition_by=None,
    )
    # Every scan must use the same input splits, even if executors are added or removed in between.
    with session_defaults(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        lines = csv_uploads.read_upload_folder(
            spark, csv_path, dataset=dataset, copy=False
        )
        first_row = lines.select("file_problem").first()
        if first_row is None or first_row.file_problem:
            raise MalformedInput(
                f"{csv_path} is unusable: {first_row.file_problem if first_row else 'empty'}"
            )
        parsed = csv_uploads.parse_lines(lines)

        def quarantine_rejected_rows(loaded: DataFrame) -> None:
            all_loaded = loaded.count() == lines.where(csv_uploads.is_record()).count()
            quarantine.overwrite(
                create_empty_df(spark, quarantine.schema)
                if all_loaded
                else csv_uploads.get_rejected_rows(parsed)
            )

        table.overwrite(
            csv_uploads.get_accepted_rows(parsed, dataset),
            before_commit=quarantine_rejected_rows,
        )
    return table.read()


class LogTables:
    """One date-partitioned table per log, plus a quarantine table and a ledger of ingested files.

    A load parses its files once into a pending table and is committed when the ledger records them. Rows are then
    appended to each table with the load number as a progress marker, so the next load completes an interrupted
    one and no file is ingested twice. Loads must not run concurrently.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.logs = {
            name: Table(
                spark,
                f"{path}/{name}",
                StructType([*schema, StructField("object_key", TEXT)]),
            )
            for name, schema in LOG_SCHEMAS.items()
        }
        self.quarantine = Table(
            spark,
            f"{path}/quarantine",
            csv_uploads.QUARANTINE_SCHEMA,
            partition_by=None,
        )
        self.ledger = Table(
            spark, f"{path}/ledger", build_schema(object_key=TEXT), partition_by=None
        )
        self.pending = Table(
            spark, f"{path}/pending", csv_uploads.PARSED_LINES_SCHEMA, partition_by=None
        )

    def load(self, uploads: DataFrame, strict: bool = False) -> None:
        """Load the log files whose ``object_key`` is new. If ``strict``, a malformed date aborts the entire load."""
        self._finish_pending()
        new_files = anti_join(
            csv_uploads.filter_log_uploads(uploads), self.ledger.read(), ["object_key"]
        )
        self.pending.overwrite(csv_uploads.parse_lines(new_files))
        if strict:
            csv_uploads.require_valid_dates(self.pending.read())
        load_number = self.ledger.version().marks.get("load", 0) + 1
        self.ledger.append(
            new_files.select("object_key").distinct(), {"load": load_number}
        )
        self._finish_pending()

    def _finish_pending(self) -> None:
        markers = self.ledger.version().marks
        if not markers or self.quarantine.version().has_reached(markers):
            return
        lines = self.pending.read()
        for name, table in self.logs.items():
            table.append(csv_uploads.get_accepted_rows(lines, name), markers)
        self.quarantine.append(csv_uploads.get_rejected_rows(lines), markers)
