"""File exports for downstream systems. Each export overwrites the previous one and returns the data read back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import HISTORY_DAYS
from shelfrank.operators import lookups, statistics
from shelfrank.operators.events import sort_by_date
from shelfrank.operators.spreading import use_small_input_splits
from shelfrank.schemas import LOG_SCHEMAS
from shelfrank.sources.csv_files import write_csv
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.stages import write_stage


def export_csv(inputs: Inputs, output_dir: str) -> Inputs:
    """Export the advertiser list and both logs as CSV directories usable as pipeline inputs, with logs sorted by date.

    Advertiser rows without an ID are dropped because they would be written as empty lines.
    """
    write_csv(
        inputs["advertiser_ids"].where(F.col("advertiser_id") != ""),
        f"{output_dir}/advertiser_ids.csv",
    )
    with use_small_input_splits(inputs.spark):
        for name in LOG_SCHEMAS:
            write_csv(sort_by_date(inputs[name]), f"{output_dir}/{name}.csv")
    return Inputs(inputs.spark, output_dir, "csv", multi_line=True)


def export_stats(
    store: DataFrame, output_dir: str, days: int = HISTORY_DAYS
) -> dict[str, DataFrame]:
    """Write each section of the statistics response as JSON Lines to ``<output_dir>/<section>``."""
    sections = statistics.sections(store, days)
    return {
        name: write_stage(df, f"{output_dir}/{name}", "json")
        for name, df in sections.items()
    }


def export_responses(store: DataFrame, output_dir: str) -> DataFrame:
    """Write the response body of every current lookup as JSON Lines, ready to be loaded into a cache."""
    return write_stage(lookups.build_response_documents(store), output_dir, "json")
