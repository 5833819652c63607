"""Daily pipeline split into tasks that exchange data through stage outputs, so a scheduler can run them separately."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from shelfrank.constants import LIST_LENGTH, TOP_CTR, TOP_PRODUCTS, WINDOW_DAYS
from shelfrank.errors import NotReady
from shelfrank.functions.dates import in_window
from shelfrank.operators.events import (
    make_active_filter,
    ad_events,
    totals,
    view_events,
)
from shelfrank.operators.models import rank_by_ctr, rank_by_views, union_rankings
from shelfrank.schemas import LOG_SCHEMAS
from shelfrank.sources.files import Folder
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.stages import (
    get_output_fingerprint,
    is_complete,
    read_stage,
    write_stage,
)
from shelfrank.sources.store import open_store
from shelfrank.sources.table import Table

TASKS = ("filter_logs", "rank_views", "rank_ctr", "publish")

# Stage outputs that each task reads or writes. A task's completion marker is valid only for their current fingerprint.
_STAGES_BY_TASK = {
    "filter_logs": [*LOG_SCHEMAS],
    "rank_views": [*LOG_SCHEMAS, TOP_PRODUCTS],
    "rank_ctr": [*LOG_SCHEMAS, TOP_CTR],
    "publish": [*LOG_SCHEMAS, TOP_PRODUCTS, TOP_CTR],
}


def stage_active_logs(
    logs: dict[str, DataFrame], advertisers: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Filter each log to active advertisers, write it to ``<output_dir>/<log>`` and return the data read back."""
    filter_active = make_active_filter(advertisers)
    return {
        name: write_stage(filter_active(df), f"{output_dir}/{name}")
        for name, df in logs.items()
    }


@dataclass(frozen=True)
class StagedRun:
    """Pipeline tasks for one run date. Outputs go to a per-date directory to isolate them from other runs.

    Rerunning a task invalidates its downstream tasks. A task raises ``NotReady`` if a required upstream output
    is missing, incomplete or stale.
    """

    inputs: Inputs
    stage_path: str
    store_path: str
    run_date: date
    days: int = WINDOW_DAYS
    k: int = LIST_LENGTH

    def filter_logs(self) -> None:
        """Stage both logs, filtered to active advertisers and the lookback window."""
        logs = {
            name: self.inputs[name].where(in_window(self.run_date, self.days))
            for name in LOG_SCHEMAS
        }
        stage_active_logs(logs, self.inputs["advertiser_ids"], self._folder)
        self._note_finished("filter_logs")

    def rank_views(self) -> None:
        """Rank products by views and stage the result."""
        self._require("filter_logs")
        counts = totals(view_events(self._read("product_views")))
        write_stage(
            rank_by_views(counts, self.run_date, self.k),
            f"{self._folder}/{TOP_PRODUCTS}",
        )
        self._note_finished("rank_views")

    def rank_ctr(self) -> None:
        """Rank products by CTR and stage the result."""
        self._require("filter_logs")
        counts = totals(ad_events(self._read("ads_views")))
        write_stage(
            rank_by_ctr(counts, self.run_date, self.k), f"{self._folder}/{TOP_CTR}"
        )
        self._note_finished("rank_ctr")

    def publish(self) -> None:
        """Overwrite the run date's partition with both staged rankings, recording completion in the same commit."""
        self._require("rank_views", "rank_ctr")
        batch = union_rankings(self._read(TOP_PRODUCTS), self._read(TOP_CTR))
        self.store.replace(batch, marks={self._mark: self._times_published() + 1})

    def run(self, task: str) -> None:
        """Run one of ``TASKS``, even if it has already finished."""
        if task not in TASKS:
            raise ValueError(f"unknown task {task!r}; the tasks are {', '.join(TASKS)}")
        getattr(self, task)()

    def resume(self, stop_after: str = TASKS[-1]) -> list[str]:
        """Run the unfinished tasks in order, up to and including ``stop_after``, and return their names."""
        executed_tasks = []
        for task in TASKS[: TASKS.index(stop_after) + 1]:
            if not self.is_finished(task):
                self.run(task)
                executed_tasks.append(task)
        return executed_tasks

    def is_finished(self, task: str) -> bool:
        """Return whether the task's outputs are complete and were built from the current stage outputs."""
        if task == "publish":
            return self._times_published() > 0
        spark = self.inputs.spark
        paths = self._paths(task)
        has_marker = Folder(spark, paths[-1]).exists(f"_finished-{self._edition(task)}")
        return has_marker and all(is_complete(spark, path) for path in paths)

    @property
    def store(self) -> Table:
        """The store that the run publishes to."""
        return open_store(self.inputs.spark, self.store_path)

    @property
    def _folder(self) -> str:
        return f"{self.stage_path}/{self.run_date}"

    @property
    def _mark(self) -> str:
        return f"run {self.run_date} {self._edition('publish')}"

    def _times_published(self) -> int:
        return self.store.version().marks.get(self._mark, 0)

    def _edition(self, task: str) -> str:
        return get_output_fingerprint(self.inputs.spark, *self._paths(task))

    def _paths(self, task: str) -> list[str]:
        return [f"{self._folder}/{name}" for name in _STAGES_BY_TASK[task]]

    def _note_finished(self, task: str) -> None:
        Folder(self.inputs.spark, self._paths(task)[-1]).create_once(
            f"_finished-{self._edition(task)}", ""
        )

    def _require(self, *tasks: str) -> None:
        for task in tasks:
            if not self.is_finished(task):
                raise NotReady(
                    f"{task} has not finished for the present stage outputs of {self.run_date}"
                )

    def _read(self, name: str) -> DataFrame:
        return read_stage(self.inputs.spark, f"{self._folder}/{name}")
