"""Utilities for passing size-bounded batches of rows to Python workers."""

import io
import os
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import shelfrank
from shelfrank.llm.ragged import batch_slices, run_offsets
from shelfrank.sources.files import Folder
from shelfrank.workspace import new_scratch_path

BATCH_BYTES = 2 << 20

# Spark's default allows 64 MB batches, and the JVM and the Python worker each hold several copies of a batch.
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_to = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and lower the Arrow batch size unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 4 * BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package once per application so that executors can import it without installing it."""
    package_dir = Path(shelfrank.__file__).parent
    if spark.sparkContext in _shipped_to or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    scratch_dir = new_scratch_path(spark, "code")
    zip_name = f"shelfrank-{uuid.uuid4().hex}.zip"
    Folder(spark, scratch_dir).create_once(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(Folder(spark, scratch_dir).uri(zip_name))
    _shipped_to.add(spark.sparkContext)


def read_tokenizer(path: str | Path) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against ``$TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col("`{}`".format(name.replace("`", "``")))


def sanitized_text_col(name: str) -> Column:
    """Return a column as valid UTF-8 text, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def fingerprint(*cols: Column | str) -> Column:
    """Hash the given columns into a 128-bit binary key.

    A struct key is avoided because its fields become nullable in Parquet, adding a cast and an extra shuffle to joins.
    """
    hashes = F.xxhash64(*cols), F.xxhash64(F.lit(1), *cols)
    return F.unhex(F.concat(*(F.lpad(F.hex(hash_col), 16, "0") for hash_col in hashes)))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def annotate_documents(
    docs: DataFrame,
    text_column: str,
    annotate_batch: Callable[[pa.Array], pa.StructArray],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns by applying ``annotate_batch`` to batches of text. Only the text leaves the JVM."""
    prepare_workers(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)

    @F.arrow_udf(output_schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in batch_slices(
                pc.binary_length(texts).to_numpy(), batch_bytes
            ):
                yield annotate_batch(texts[row_slice])

    annotations = annotate_udf(sanitized_text_col(text_column))
    return docs.withColumns({name: annotations[name] for name in output_schema.names})


def split_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches based on the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), batch_bytes
        ):
            yield batch[row_slice]


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    process: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``process`` to batches of complete groups and their offsets. Like ``applyInArrow`` for many small groups."""
    prepare_workers(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            if len(offsets) > 1:
                yield from process(batch[: offsets[-1]], offsets)
            pending = [batch[offsets[-1] :]]
        for batch in pending:
            yield from process(batch, np.array([0, len(batch)]))

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
