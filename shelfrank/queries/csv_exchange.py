"""CSV export, ingestion and validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.events import union_datasets
from shelfrank.plans.exports import export_csv
from shelfrank.plans.ingest import LogTables
from shelfrank.schemas import ADS_VIEWS_SCHEMA, RUN_INPUT_SCHEMAS
from shelfrank.sources import uploads
from shelfrank.sources.inputs import Inputs
from shelfrank.workspace import new_scratch_path


def export_logs_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the advertiser list and both logs as CSV, and read all rows back."""
    exported_dfs = export_csv(
        Inputs(spark, data_dir), output or new_scratch_path(spark, "csv-export")
    )
    return union_datasets(
        **{name: exported_dfs[name] for name in RUN_INPUT_SCHEMAS}
    ).select("dataset", *ADS_VIEWS_SCHEMA.names)


def ingest_csv_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded logs into typed tables, and return their rows together with the quarantined lines."""
    tables = LogTables(spark, output or new_scratch_path(spark, "ingested"))
    tables.load(Inputs(spark, data_dir)["csv_objects"])
    loaded_df = union_datasets(
        **{name: table.read() for name, table in tables.logs.items()}
    )
    status = F.coalesce("reason", F.lit(uploads.STATUS_OK)).alias("status")
    lines_df = loaded_df.unionByName(
        tables.quarantine.read().where("line_number > 1"), allowMissingColumns=True
    )
    return lines_df.select("object_key", "dataset", status, *ADS_VIEWS_SCHEMA.names)


def validate_csv_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header and lines, and flag unintended index columns and duplicate uploads."""
    return uploads.validate_uploads(Inputs(spark, data_dir)["csv_objects"])
