"""Default dates and scratch store setup for the built-in queries."""

from datetime import date

from shelfrank.schemas import RECOMMENDATIONS_SCHEMA
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.store import open_store
from shelfrank.sources.table import Table
from shelfrank.workspace import new_scratch_path

FIRST_RUN_DATE = date(2023, 5, 5)
WEEK_BEFORE_RUN = date(2023, 5, 24)
RUN_DATE = date(2023, 5, 31)
LAST_EVENT_DATE = date(2023, 6, 7)


def create_scratch_store(inputs: Inputs) -> Table:
    """Copy the ``recommendations`` table to a scratch store that a job can safely modify."""
    path = new_scratch_path(inputs.spark, "store")
    Table(inputs.spark, path, RECOMMENDATIONS_SCHEMA).overwrite(
        inputs["recommendations"]
    )
    return open_store(inputs.spark, path)
