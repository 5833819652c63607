"""Document quality classifier that learns passage attention weights from document-level labels."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.attention import GatedAttention
from shelfrank.llm.ragged import (
    GOLDEN_RATIO,
    Ragged,
    hash_spans,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    records,
)
from shelfrank.llm.sampling import bottom_k_sample
from shelfrank.llm.tasks import (
    BATCH_BYTES,
    annotate_documents,
    quoted_col,
    sanitized_text_col,
)
from shelfrank.workspace import materialize, drop_materialized

PASSAGE_BYTES = 512

_WORD_BUCKETS, _LONGEST_WORD = 64, 24
_NUM_FEATURES = 256 + _WORD_BUCKETS + _LONGEST_WORD + 5
_log = logging.getLogger(__name__)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_documents: int = 8000,
    max_passages: int = 64_000,
) -> GatedAttention:
    """Train the classifier on documents labelled 1 (good) or 0 (bad) in ``labels``.

    Training uses a hash-based sample of at most ``max_documents`` whole documents and ``max_passages`` passages in
    total. Null labels are ignored, multiple labels for the same id are averaged, and rows are deduplicated. If no
    document is labelled, a warning is logged and the model scores everything 0.5.
    """
    avg_labels_df = labels.groupBy(quoted_col(id_column).alias("id")).agg(
        F.avg(quoted_col(label_column).cast("double")).alias("label")
    )
    text_df = docs.select(
        quoted_col(id_column).alias("id"), sanitized_text_col(text_column).alias("text")
    )
    text_df = text_df.withColumn("lot", F.xxhash64("id", "text"))
    sizes_df = text_df.select(
        "id",
        "lot",
        F.greatest(F.ceil(F.octet_length("text") / PASSAGE_BYTES), F.lit(1)).alias(
            "size"
        ),
    )
    labelled_df = materialize(
        sizes_df.distinct()
        .join(avg_labels_df.dropna(), "id")
        .select("lot", "size", "label"),
        "labelled",
    )
    sampled_labels, passage_budget = {}, max_passages
    for doc_hash, n_passages, label in bottom_k_sample(
        labelled_df, max_documents
    ).collect():
        if n_passages <= passage_budget:
            sampled_labels[doc_hash], passage_budget = (
                label,
                passage_budget - n_passages,
            )
    drop_materialized(labelled_df)
    if not sampled_labels:
        _log.warning(
            "no labelled document to learn quality from; every score will be 0.5"
        )

    sample_keys_df = docs.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(list(sampled_labels), pa.int64())})
    )
    sample_df = text_df.join(F.broadcast(sample_keys_df), "lot").dropDuplicates(["lot"])
    table = (
        annotate_documents(sample_df, "text", _packed_features, "features binary")
        .select("lot", "features")
        .toArrow()
    )
    table = table.sort_by("lot")
    packed = Ragged.of_texts(table["features"].combine_chunks())
    bags = Ragged(
        packed.values.view(np.float16).reshape(-1, _NUM_FEATURES),
        packed.offsets // (2 * _NUM_FEATURES),
    )
    return GatedAttention.fit(
        bags,
        np.array([sampled_labels[doc_hash] for doc_hash in table["lot"].to_pylist()]),
    )


def score_quality(
    docs: DataFrame, model: GatedAttention, text_column: str = "text"
) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 (higher is better) and per-passage ``attention`` weights.

    Each text is split into equal-sized passages of up to ``PASSAGE_BYTES``. The passages are encoded and pooled
    with gated attention, and the pooled encoding is scored. No shuffle is required.

    A null or empty text is scored as one empty passage, and identical passages get equal weights. Each input row
    produces one output row, including duplicates and very long texts. Existing columns with the two output names
    are overwritten.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        bags = passage_features(Ragged.of_texts(texts))
        result = model.forward(bags)
        return records(
            score=result.scores.astype(float),
            attention=Ragged(result.attention, bags.offsets).to_lists(),
        )

    return annotate_documents(
        docs, text_column, score_batch, "score double, attention array<float>"
    )


def filter_by_quality(
    docs: DataFrame, model: GatedAttention, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their original columns unchanged."""
    wrapped_df = docs.select(
        quoted_col(text_column).alias("text"), F.struct("*").alias("row")
    )
    return (
        score_quality(wrapped_df, model)
        .where(F.col("score") >= threshold)
        .select("row.*")
    )


def passage_features(texts: Ragged) -> Ragged:
    """Split each text into passages and return one feature vector per passage."""
    counts = np.maximum(-(-texts.lengths // PASSAGE_BYTES), 1)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    starts = (
        texts.starts[text_ids]
        + concat_ranges(0, counts) * texts.lengths[text_ids] // counts[text_ids]
    )
    passages = Ragged(texts.values, np.append(starts, len(texts.values)))
    features = np.empty((len(passages), _NUM_FEATURES), np.float32)
    for rows in batch_slices(passages.lengths + _NUM_FEATURES, BATCH_BYTES // 4):
        features[rows] = _featurize_passages(passages.slice(rows))
    return Ragged(features, lengths_to_offsets(counts))


def _packed_features(texts: pa.Array) -> pa.StructArray:
    bags = passage_features(Ragged.of_texts(texts))
    packed = Ragged(
        bags.values.astype(np.float16).ravel(), bags.offsets * _NUM_FEATURES
    )
    return records(features=packed.to_binary().cast(pa.binary()))


def _featurize_passages(passages: Ragged) -> np.ndarray:
    """Compute each passage's byte, word and word-length distributions, size, word density and repetition rates."""
    n_passages = len(passages)
    byte_passage_ids = passages.owners()
    is_word_byte = passages.values > ord(" ")
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[passages.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_hashes = hash_spans(passages.values, starts, ends - starts)
    word_passage_ids = byte_passage_ids[starts]
    n_words = np.maximum(np.bincount(word_passage_ids, minlength=n_passages), 1)
    bigram_starts = np.flatnonzero(word_passage_ids[1:] == word_passage_ids[:-1])
    bigram_hashes = (
        word_hashes[bigram_starts] * GOLDEN_RATIO + word_hashes[bigram_starts + 1]
    )
    adjacent_repeats = bigram_starts[
        word_hashes[bigram_starts] == word_hashes[bigram_starts + 1]
    ]
    return np.column_stack(
        [
            _sqrt_frequencies(byte_passage_ids, passages.values, n_passages, 256),
            _sqrt_frequencies(
                word_passage_ids,
                (word_hashes % _WORD_BUCKETS).astype(np.int64),
                n_passages,
                _WORD_BUCKETS,
            ),
            _sqrt_frequencies(
                word_passage_ids,
                np.minimum(ends - starts, _LONGEST_WORD) - 1,
                n_passages,
                _LONGEST_WORD,
            ),
            passages.lengths / PASSAGE_BYTES,
            n_words / np.maximum(passages.lengths, 1),
            np.bincount(word_passage_ids[adjacent_repeats], minlength=n_passages)
            / n_words,
            _count_repeats(word_passage_ids, word_hashes, n_passages) / n_words,
            _count_repeats(word_passage_ids[bigram_starts], bigram_hashes, n_passages)
            / n_words,
        ]
    )


def _sqrt_frequencies(
    passage_ids: np.ndarray, buckets: np.ndarray, n_passages: int, n_buckets: int
) -> np.ndarray:
    """Return the square root of each bucket's relative frequency per passage, giving vectors with unit L2 norm."""
    counts = np.bincount(
        passage_ids * n_buckets + buckets, minlength=n_passages * n_buckets
    ).reshape(n_passages, n_buckets)
    return np.sqrt(
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
    )


def _count_repeats(
    passage_ids: np.ndarray, hashes: np.ndarray, n_passages: int
) -> np.ndarray:
    """Count the duplicate hashes in each passage, excluding first occurrences."""
    keys = np.sort(passage_ids << 32 | (hashes >> 32).astype(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_passages)
