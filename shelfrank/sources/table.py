"""Versioned Parquet tables with atomic commits.

Spark's partition overwrite deletes and then renames, so a read or a crash in between exposes a missing
partition. Here Spark writes each change to a new folder, and a small manifest then lists the active folders::

    data/batch=<id>/date=2023-05-31/part-*.parquet
    versions/7.json

Data files are immutable, so a DataFrame is a consistent snapshot of its version until that version expires.
"""

import json
import logging
import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.errors import ConcurrentUpdate, ShelfrankError
from shelfrank.schemas import PRODUCT_KEY, conform_to_schema, create_empty_df
from shelfrank.sources.files import Folder

log = logging.getLogger(__name__)

# Spark's folder name for a null partition value. It also names the only partition of an unpartitioned table.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = date | str | None
PartitionFolders = dict[str, list[str]]
ProgressMarkers = Mapping[str, int]
DataFrameCallback = Callable[[DataFrame], None]

# Data folders written by this process, mapped to the time they were removed from their table (None until then).
_own_folders: dict[tuple[str, str], float | None] = {}


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 represents a table that does not exist yet.

    ``folders`` lists the data folders of each partition. ``marks`` are progress markers, such as the last
    applied batch; they are committed atomically with the rows, which makes retries idempotent.
    """

    number: int = 0
    folders: PartitionFolders = field(default_factory=dict)
    marks: ProgressMarkers = field(default_factory=dict)
    columns: str = ""
    partition_by: str | None = None

    def dates(self) -> list[date]:
        """Return the non-empty dates of a date-partitioned table, in ascending order."""
        return sorted(
            date.fromisoformat(name) for name in self.folders if name != NULL_PARTITION
        )

    def folders_of(self, partitions: Iterable[Partition]) -> list[str]:
        """Return the data folders of the given partitions."""
        return [
            folder
            for name in sorted(_to_partition_names(partitions))
            for folder in self.folders.get(name, [])
        ]

    def changed_since(self, earlier: Self) -> list[str]:
        """Return the partitions that differ between this version and ``earlier``."""
        names = {*self.folders, *earlier.folders}
        return sorted(
            name
            for name in names
            if self.folders.get(name) != earlier.folders.get(name)
        )

    def has_reached(self, marks: ProgressMarkers | None) -> bool:
        """Return whether a change with these progress markers has already been committed."""
        return bool(marks) and all(
            self.marks.get(name, -1) >= value for name, value in marks.items()
        )


class Table:
    """A table with a fixed schema, optionally partitioned by one column.

    A write with ``marks`` is skipped if the table has already reached those progress markers. A write derived
    from stored rows passes their version as ``based_on`` and raises ``ConcurrentUpdate`` if another job has
    changed the same partitions since. Other concurrent writes all succeed and are committed in sequence. A
    ``before_commit`` hook receives the staged rows before they become visible, and may abort the commit by raising.

    Rows are rebalanced before a write, which gives each partition few files yet splits one that is too large
    for a task. They are then sorted by advertiser and product, which shrinks the files and any later shuffle of
    them. ``arrange`` replaces both steps. ``codec`` overrides the session's compression codec for new files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = "date",
        arrange: Callable[[DataFrame], DataFrame] | None = None,
        codec: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.codec = codec
        self._arrange = arrange or self._rebalance
        self._folder = Folder(spark, self.path)

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Self | None:
        """Open the table at ``path`` with its original schema and partitioning, or return None if there is none."""
        folder = Folder(spark, path)
        if not folder.exists(_version_file_path(1)):
            return None
        first_version = _load_version(folder, 1)
        return cls(
            spark,
            path,
            StructType.fromDDL(first_version.columns),
            first_version.partition_by,
        )

    def create(self) -> Self:
        """Create an empty table if it does not exist. An existing table is left unchanged."""
        if self.version().number == 0:
            self._advance(Version(), {}, {})
        return self

    def version(self, number: int | None = None) -> Version:
        """Load the version with the given number, defaulting to the latest."""
        number = self._latest_number() if number is None else number
        if number == 0:
            return Version()
        version = _load_version(self._folder, number)
        if version.columns != self.schema.simpleString():
            raise ShelfrankError(
                f"{self.path} holds {version.columns}, not {self.schema.simpleString()}"
            )
        return version

    def read(
        self,
        partitions: Iterable[Partition] | None = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read the given partitions, or all by default. Other partitions are pruned before file listing."""
        version = version or self.version()
        folders = version.folders_of(
            version.folders if partitions is None else partitions
        )
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).select(
            self.schema.names
        )

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``rows``. Only one value per partition is collected."""
        if not self.partition_by:
            return [None]
        return [
            row[0]
            for row in rows.select(F.col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        ]

    def append(
        self,
        rows: DataFrame,
        marks: ProgressMarkers | None = None,
        based_on: Version | None = None,
    ) -> None:
        """Append rows without rewriting existing files."""
        if not self.version().has_reached(marks):
            self._commit(self._write(rows), set(), marks, based_on)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition] = (),
        marks: ProgressMarkers | None = None,
        based_on: Version | None = None,
        before_commit: DataFrameCallback | None = None,
    ) -> None:
        """Overwrite every partition present in ``rows`` and truncate any additional ``partitions``."""
        if not self.version().has_reached(marks):
            staged = self._write(rows, before_commit)
            self._commit(
                staged, set(staged) | _to_partition_names(partitions), marks, based_on
            )

    def prepare(self, rows: DataFrame) -> Callable[[], None]:
        """Stage a ``replace`` and return a callback that commits it. The rows stay invisible until it is called."""
        staged = self._write(rows)
        return lambda: self._commit(staged, set(staged), None, None)

    def revert(self, number: int) -> None:
        """Revert the commit that created version ``number``, keeping all later commits. This is idempotent.

        Raises ``ConcurrentUpdate`` if one of its partitions has changed since, and ``ShelfrankError`` if the
        rows that it replaced have expired.
        """
        if not 1 <= number <= self._latest_number():
            raise ShelfrankError(f"{self.path} has no version {number}")
        before = self.version(number - 1)
        after = self.version(number)
        changed = after.changed_since(before)
        revert_marker = {f"reverted {number}": 1}
        while not (current := self.version()).has_reached(revert_marker):
            if current.folders_of(changed) != after.folders_of(changed):
                raise ConcurrentUpdate(
                    f"a partition that version {number} of {self.path} wrote has changed since"
                )
            if not all(map(self._folder.exists, before.folders_of(changed))):
                raise ShelfrankError(
                    f"the rows that version {number} of {self.path} replaced have expired"
                )
            restored = current.folders | {
                name: before.folders.get(name, []) for name in changed
            }
            self._advance(current, restored, {**current.marks, **revert_marker})

    def overwrite(
        self,
        rows: DataFrame,
        marks: ProgressMarkers | None = None,
        before_commit: DataFrameCallback | None = None,
    ) -> None:
        """Overwrite the entire table, replacing all rows and progress markers."""
        folders = {
            name: [folder] for name, folder in self._write(rows, before_commit).items()
        }
        while not self._advance(self.version(), folders, marks or {}):
            continue

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Rewrite the partitions present in ``rows`` as ``combine(existing_rows, rows)``."""
        version = self.version()
        if not version.has_reached(marks):
            affected_partitions = self.partitions_of(rows) if version.folders else []
            self.replace(
                combine(self.read(affected_partitions, version), rows),
                affected_partitions,
                marks,
                version,
            )

    def detach(
        self, folders: Collection[str], marks: ProgressMarkers | None = None
    ) -> None:
        """Remove data folders from the manifest and record the progress markers. No files are deleted."""
        while True:
            current = self.version()
            remaining = {
                name: [path for path in paths if path not in folders]
                for name, paths in current.folders.items()
            }
            if remaining == current.folders or self._advance(
                current, remaining, {**current.marks, **(marks or {})}
            ):
                return

    def file_sizes(self, version: Version) -> dict[str, list[int]]:
        """Return the size in bytes of each data file, by partition."""
        return {
            name: [
                size
                for folder in paths
                for size in self._folder.data_file_sizes(folder)
            ]
            for name, paths in version.folders.items()
        }

    def expire(self, grace: timedelta = timedelta()) -> None:
        """Delete the folders that this process wrote and then removed from the table at least ``grace`` ago.

        The grace period lets readers of older versions finish. Folders from other runs are never deleted, only
        listed by ``unused_folders``.
        """
        cutoff = time.monotonic() - grace.total_seconds()
        for (path, folder), removed_at in _own_folders.copy().items():
            if path == self.path and removed_at is not None and removed_at <= cutoff:
                self._folder.delete(folder)
                _own_folders.pop((path, folder), None)

    def unused_folders(self) -> list[str]:
        """List data folders the current version does not reference. They can be expired while no job uses the table."""
        version = self.version()
        referenced = set(version.folders_of(version.folders))
        batches = [
            self._folders_in(f"data/{batch}") for batch in self._folder.children("data")
        ]
        return [
            f"{self.path}/{folder}"
            for batch in batches
            for folder in batch.values()
            if folder not in referenced
        ]

    def _commit(
        self,
        staged: dict[str, str],
        cleared: set[str],
        marks: ProgressMarkers | None,
        based_on: Version | None,
    ) -> None:
        affected_partitions = cleared | set(staged)
        while not (current := self.version()).has_reached(marks):
            if based_on and based_on.folders_of(
                affected_partitions
            ) != current.folders_of(affected_partitions):
                raise ConcurrentUpdate(
                    f"{self.path} has changed since version {based_on.number}"
                )
            folders = {
                name: paths
                for name, paths in current.folders.items()
                if name not in cleared
            }
            folders |= {
                name: [*folders.get(name, []), folder]
                for name, folder in staged.items()
            }
            if self._advance(current, folders, {**current.marks, **(marks or {})}):
                return

    def _write(
        self, rows: DataFrame, before_commit: DataFrameCallback | None = None
    ) -> dict[str, str]:
        self._folder.require_safe_commits()
        batch = f"data/batch=b{uuid.uuid4().hex}"
        output_df = self._arrange(conform_to_schema(rows, self.schema))
        output_df.write.parquet(
            f"{self.path}/{batch}",
            partitionBy=self.partition_by,
            compression=self.codec,
        )
        staged = self._folders_in(batch)
        _own_folders.update({(self.path, folder): None for folder in staged.values()})
        if before_commit:
            before_commit(
                self.read(
                    version=Version(
                        folders={name: [folder] for name, folder in staged.items()}
                    )
                )
            )
        return staged

    def _rebalance(self, rows: DataFrame) -> DataFrame:
        if not self.partition_by:
            return rows
        sort_columns = [name for name in PRODUCT_KEY if name in self.schema.names]
        return rows.hint("rebalance", self.partition_by).sortWithinPartitions(
            self.partition_by, *sort_columns
        )

    def _folders_in(self, batch: str) -> dict[str, str]:
        if not self.partition_by:
            return {NULL_PARTITION: batch}
        prefix = f"{self.partition_by}="
        names = [
            name for name in self._folder.children(batch) if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{batch}/{name}" for name in names}

    def _advance(
        self, current: Version, folders: PartitionFolders, marks: ProgressMarkers
    ) -> bool:
        """Try to commit the version after ``current``. Return False if another job committed it first."""
        self._folder.require_safe_commits()
        non_empty = {name: paths for name, paths in folders.items() if paths}
        version = Version(
            current.number + 1,
            non_empty,
            marks,
            self.schema.simpleString(),
            self.partition_by,
        )
        name = _version_file_path(version.number)
        committed = self._folder.create_once(name, json.dumps(asdict(version)))
        if committed:
            changed = version.changed_since(current)
            log.info(
                "committed version %d of %s, changing %s",
                version.number,
                self.path,
                changed,
            )
            paths = set(version.folders_of(changed))
            for folder in paths.union(current.folders_of(changed)):
                if (self.path, folder) in _own_folders:
                    _own_folders[self.path, folder] = (
                        None if folder in paths else time.monotonic()
                    )
        elif not self._folder.exists(name):
            raise OSError(f"cannot create {self.path}/{name}")
        return committed

    def _latest_number(self) -> int:
        """Find the latest version number. Numbers are contiguous, so binary search avoids listing a long history."""

        def is_missing(number: int) -> bool:
            return not self._folder.exists(_version_file_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _version_file_path(number: int) -> str:
    return f"versions/{number}.json"


def _load_version(folder: Folder, number: int) -> Version:
    return Version(**json.loads(folder.read_text(_version_file_path(number))))


def _to_partition_names(partitions: Iterable[Partition]) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for value in partitions}
