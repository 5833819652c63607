"""Data retention for the serving store and small-file compaction for log tables."""

from contextlib import suppress
from datetime import date, timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import HISTORY_DAYS
from shelfrank.errors import ConcurrentUpdate
from shelfrank.operators.events import make_active_filter
from shelfrank.sources.table import NULL_PARTITION, Partition, Table, Version

TARGET_FILE_BYTES = 128 << 20

_PURGED_BEFORE = "purged before"


def purge(
    store: Table,
    archive: Table,
    advertisers: DataFrame,
    days: int = HISTORY_DAYS,
    grace: timedelta = timedelta(),
) -> None:
    """Delete inactive advertisers' rows, and archive rows that have a null date or are past the retention period.

    The archive is written first, and its commit records the source version of the store. If the job stops before
    the archived partitions are detached from the store, the next purge detaches them first, so no row is lost or
    archived twice unless its partition is rewritten in between. An archive must not be shared between stores.

    Replaced files are then cleaned up by ``Table.expire``, with a ``grace`` period for active readers.
    """
    _detach_archived_partitions(store, archive)
    version = store.version()
    filter_active = make_active_filter(advertisers)
    dates = version.dates()
    cutoff = dates[-1].toordinal() - days if dates else 0
    expired = filter_active(
        store.read(_get_expired_partitions(version, cutoff), version)
    )
    archive.append(expired, marks={"store version": version.number, "cutoff": cutoff})
    _detach_archived_partitions(store, archive)
    retained_dates = [day for day in dates if day.toordinal() >= cutoff]
    store.replace(
        filter_active(store.read(retained_dates, version)),
        retained_dates,
        based_on=version,
    )
    store.expire(grace)


def is_purged(version: Version, day: date) -> bool:
    """Return whether the date is before the store's purge cutoff and therefore intentionally absent."""
    return day.toordinal() < version.marks.get(_PURGED_BEFORE, 0)


def compact_small_files(
    table: Table, file_bytes: int = TARGET_FILE_BYTES, grace: timedelta = timedelta()
) -> None:
    """Compact partitions into files of about ``file_bytes`` if their two smallest files total under half that size.

    Retries if a partition is appended to concurrently. Replaced files are cleaned up by ``Table.expire``.
    """
    while True:
        version = table.version()
        target_file_counts = {
            name: -(-sum(sizes) // file_bytes)
            for name, sizes in table.file_sizes(version).items()
            if len(sizes) > 1 and sum(sorted(sizes)[:2]) < file_bytes / 2
        }
        if not target_file_counts:
            table.expire(grace)
            return
        repartition = partial(_repartition_for_compaction, table, target_file_counts)
        writer = Table(
            table.spark,
            table.path,
            table.schema,
            table.partition_by,
            repartition,
            table.codec,
        )
        with suppress(ConcurrentUpdate):
            writer.replace(
                table.read(target_file_counts, version),
                target_file_counts,
                based_on=version,
            )


def _repartition_for_compaction(
    table: Table, files: dict[str, int], rows: DataFrame
) -> DataFrame:
    """Distribute each table partition's rows, including duplicates, round-robin across one task per target file."""
    partition = (
        F.col(table.partition_by).cast("string") if table.partition_by else F.lit(None)
    )
    name = F.coalesce(partition, F.lit(NULL_PARTITION))
    offsets = list(accumulate(files.values(), initial=0))
    names = F.lit(list(files))
    file_counts = F.lit(list(files.values()))
    file_index = (
        F.monotonically_increasing_id() % F.map_from_arrays(names, file_counts)[name]
    )
    return rows.repartitionById(
        offsets[-1],
        (F.map_from_arrays(names, F.lit(offsets[:-1]))[name] + file_index).cast("int"),
    )


def _get_expired_partitions(version: Version, cutoff: int) -> list[Partition]:
    return [None, *(day for day in version.dates() if day.toordinal() < cutoff)]


def _detach_archived_partitions(store: Table, archive: Table) -> None:
    markers = archive.version().marks
    if "store version" in markers:
        source = store.version(markers["store version"])
        store.detach(
            set(source.folders_of(_get_expired_partitions(source, markers["cutoff"]))),
            {_PURGED_BEFORE: markers["cutoff"]},
        )
