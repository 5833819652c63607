"""Language identification that also labels the spans of mixed-language text."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.ragged import (
    CODE_POINTS,
    Ragged,
    code_points,
    to_list_array,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    records,
    run_offsets,
    splitmix64,
)
from shelfrank.llm.tasks import (
    BATCH_BYTES,
    annotate_documents,
    quoted_col,
    prepare_workers,
    split_text_batches,
    sanitized_text_col,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Supported Unicode scripts. Letters from all other scripts share one catch-all category.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil Telugu "
    "Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana Katakana Han"
).split()
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.01

_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPTS) + 1
_MARK = len(SCRIPTS) + 2
_LONGEST_GRAM, _GRAM_BITS = 4, 17
_NGRAM_BUCKETS = 1 << _GRAM_BITS
_BACKGROUND_WEIGHT = 0.01
_MAX_WORD_EVIDENCE, _WRONG_SCRIPT = 6.0, 15.0
_PHRASE_WORDS = 3
_CELLS_PER_BATCH = 1 << 20
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes weights for hashed character n-grams, and the candidate languages for each script.

    Languages are ordered by descending frequency in the training data.
    """

    languages: tuple[str, ...]
    gram_weights: np.ndarray
    uses_script: np.ndarray


class _Words(NamedTuple):
    """Words (runs of same-script letters) in a batch of texts. Positions are in code points within each text."""

    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    which: np.ndarray
    distinct: Ragged


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    documents_per_language: int = 20_000,
) -> LanguageModel:
    """Train a language classifier on labelled rows with at least one letter. The training set may be empty.

    Languages with more than ``documents_per_language`` such rows are downsampled to about that many by text hash.
    Features are counted on the executors; the driver collects only one fixed-size table per language.
    """
    prepare_workers(docs.sparkSession)
    train_df = docs.select(
        quoted_col(label_column).cast("string").alias("lang"),
        sanitized_text_col(text_column).alias("text"),
    )
    train_df = train_df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    doc_counts = dict(
        train_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {MAX_LANGUAGES} languages")
    counts = np.zeros((_NGRAM_BUCKETS + _MARK, max(len(doc_counts), 1)))
    if doc_counts:
        lang_idx = (
            F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
        )
        is_sampled = (
            F.pmod(
                F.xxhash64("text"), F.get(F.lit(list(doc_counts.values())), lang_idx)
            )
            < documents_per_language
        )
        totals = (
            train_df.where(is_sampled)
            .select(lang_idx.alias("language"), "text")
            .mapInArrow(_count_features, "feature long, language long, count double")
            .groupBy("feature", "language")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts[totals["feature"].to_numpy(), totals["language"].to_numpy()] = totals[
            "count"
        ].to_numpy()
    ngram_freqs, script_freqs = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [_NGRAM_BUCKETS])
    )
    background = ngram_freqs.mean(axis=1, keepdims=True) + 1e-12
    weights = np.log1p(ngram_freqs / (_BACKGROUND_WEIGHT * background)) / _LONGEST_GRAM
    return LanguageModel(
        tuple(doc_counts) or (UNDETERMINED,),
        weights.astype(np.float32),
        script_freqs >= MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    switch_penalty: float = 10.0,
) -> DataFrame:
    """Add single-language ``spans``, the dominant language by letter count (``lang_pred``), and its ``score``.

    Each word's candidate languages are filtered by script and scored by character n-grams. Viterbi decoding then
    finds the best label sequence, where each language switch costs ``switch_penalty`` in natural-log units. Spans
    are in code points, end exclusive. The score is the dominant language's fraction of the letters times its
    posterior over its own words. Phrases repeated within a text add to the letter counts only once, so that
    boilerplate such as menus or duplicated lines cannot dominate the prediction.

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as do all texts if the model was
    trained on no data. Ties and unknown scripts fall back to the most frequent training language. Each input row
    produces one output row, including duplicates and very long texts. Existing columns with the three output
    names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    batch_bytes = min(2 * BATCH_BYTES, 8 * BATCH_BYTES // len(model.languages))
    return annotate_documents(
        docs,
        text_column,
        lambda texts: _identify_batch(texts, broadcast_model.value, switch_penalty),
        _RESULT_SCHEMA,
        batch_bytes,
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's label, given one row of ``scores`` per word. Decoding is vectorized across texts."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    # Order words by position within their text, so that each step reads one contiguous slice.
    order = offsets[longest_first][concat_ranges(0, active_counts)] + np.repeat(
        np.arange(len(active_counts)), active_counts
    )
    path_scores = scores[order]
    bounds = lengths_to_offsets(active_counts).tolist()
    prev_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for start, stop in zip(bounds, bounds[1:]):
        step_scores = path_scores[start:stop]
        step_scores += prev_scores[: stop - start]
        step_scores -= step_scores.max(axis=1, keepdims=True)
        prev_scores = np.maximum(step_scores, -penalty)
    in_text_order = np.empty_like(path_scores)
    in_text_order[order] = path_scores
    return _trace_back(in_text_order, offsets, penalty)


def _trace_back(
    path_scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Backtrack from each text's end, switching to the best label where the current one scores below ``-penalty``."""
    switch_points = [
        np.append(-1, np.flatnonzero(column < -penalty)) for column in path_scores.T
    ]
    labels = np.zeros(len(path_scores), np.int64)
    for text_start, end in zip(
        offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
    ):
        while end > text_start:
            label = path_scores[end - 1].argmax()
            start = max(
                text_start,
                switch_points[label][switch_points[label].searchsorted(end - 1) - 1]
                + 1,
            )
            labels[start:end], end = label, start
    return labels


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    words = _split_words(
        texts if model.uses_script.any() else pa.array([""] * len(texts))
    )
    scores = _score_words(words.distinct, model)[words.which]
    labels = viterbi_decode(scores, words.offsets, penalty)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    span_offsets = run_offsets(text_ids, labels)
    first_word = span_offsets[:-1]
    last_word = span_offsets[1:] - 1
    span_text_ids = text_ids[first_word]
    span_labels = labels[first_word]

    letter_counts, evidence = np.zeros((2, len(texts), len(model.languages)))
    np.add.at(
        letter_counts,
        (span_text_ids, span_labels),
        np.add.reduceat(_deduplicated_word_lengths(words, text_ids), first_word),
    )
    dominant_lang = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    is_dominant = span_labels == dominant_lang[span_text_ids]
    np.add.at(
        evidence,
        span_text_ids[is_dominant],
        np.add.reduceat(scores, first_word)[is_dominant],
    )
    odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    posterior = odds[np.arange(len(texts)), dominant_lang] / odds.sum(axis=1)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    spans = records(
        start=words.starts[first_word],
        end=words.starts[last_word] + words.lengths[last_word],
        lang=lang_names.take(span_labels),
    )
    return records(
        lang_pred=lang_names.take(
            np.where(total_letters > 0, dominant_lang, len(model.languages))
        ),
        score=posterior * letter_counts.max(axis=1) / np.maximum(total_letters, 1),
        spans=to_list_array(spans, np.searchsorted(first_word, words.offsets)),
    )


def _deduplicated_word_lengths(words: _Words, text_ids: np.ndarray) -> np.ndarray:
    """Return each word's length, or 0 if it ends a ``_PHRASE_WORDS``-word phrase already seen in the same text."""
    phrase_hashes = (text_ids.astype(np.uint64) + 1) << 32
    positions = concat_ranges(0, np.diff(words.offsets))
    for lag in range(_PHRASE_WORDS):
        phrase_hashes = splitmix64(phrase_hashes) + np.where(
            positions >= lag, np.roll(words.which, lag), -1
        ).astype(np.uint64)
    return np.where(pd.Index(phrase_hashes).duplicated(), 0, words.lengths)


def _score_words(words: Ragged, model: LanguageModel) -> np.ndarray:
    """Score each language relative to the word's best candidate. For unknown scripts, all scores are equal."""
    scores = np.zeros((len(words), len(model.languages)), np.float32)
    for rows in batch_slices(
        words.lengths + 2, _CELLS_PER_BATCH // len(model.languages)
    ):
        batch = words.slice(rows)
        weights = sum(
            model.gram_weights.take(ngrams, axis=0) for ngrams in _hash_ngrams(batch)
        )
        scores[rows] = np.add.reduceat(
            weights, lengths_to_offsets(batch.lengths + 2)[:-1]
        )
    is_candidate = model.uses_script[_script_table()[words.values[words.starts]]]
    best_scores = np.where(is_candidate, scores, 0).max(axis=1, keepdims=True)
    return np.where(
        is_candidate,
        np.maximum(scores - best_scores, -_MAX_WORD_EVIDENCE),
        np.float32(-_WRONG_SCRIPT),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one partition's features per language: hashed n-grams first, followed by words per script."""
    totals = {}
    for batch in split_text_batches(batches):
        for language in pc.unique(batch["language"]).to_pylist():
            words = _split_words(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            vocab = words.distinct
            word_counts = np.bincount(words.which)
            counts = totals.setdefault(language, np.zeros(_NGRAM_BUCKETS + _MARK))
            counts[_NGRAM_BUCKETS:] += np.bincount(
                _script_table()[vocab.values[vocab.starts]], word_counts, _MARK
            )
            for ngrams in _hash_ngrams(vocab):
                counts[1:_NGRAM_BUCKETS] += np.bincount(
                    ngrams, np.repeat(word_counts, vocab.lengths + 2), _NGRAM_BUCKETS
                )[1:]
    for language, counts in totals.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "feature": feature_ids,
                "language": np.full(len(feature_ids), language),
                "count": counts[feature_ids],
            }
        )


def _hash_ngrams(words: Ragged) -> Iterator[np.ndarray]:
    """For each n, yield the n-gram hash at every position of the words, padded on both sides; 0 where none fits."""
    padded_lengths = words.lengths + 2
    letters = np.zeros(padded_lengths.sum() + _LONGEST_GRAM, np.uint32)
    letters[
        concat_ranges(lengths_to_offsets(padded_lengths)[:-1] + 1, words.lengths)
    ] = words.values
    remaining = -concat_ranges(-padded_lengths, padded_lengths)
    hashes = np.ones(len(remaining), np.uint32)
    for step in range(_LONGEST_GRAM):
        hashes = (hashes + letters[step : step + len(remaining)]) * np.uint32(
            0x9E3779B1
        )
        yield (hashes >> (32 - _GRAM_BITS)) * (remaining > step)


def _split_words(texts: pa.Array) -> _Words:
    characters = code_points(Ragged.of_texts(pc.utf8_lower(texts)))[0]
    scripts = _script_table()[characters.values]
    marks = np.flatnonzero(scripts == _MARK)
    # A combining mark inherits the script of the preceding character, unless it starts the text.
    is_leading = np.isin(marks, characters.offsets)
    scripts[marks[is_leading]], marks = _NO_LETTER, marks[~is_leading]
    scripts[marks] = scripts[
        np.maximum.accumulate(np.where(np.diff(marks, prepend=-1) > 1, marks - 1, 0))
    ]
    is_boundary = np.ones(len(scripts) + 1, bool)
    is_boundary[1:-1] = scripts[1:] != scripts[:-1]
    is_boundary[characters.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(scripts[boundaries[:-1]])
    starts = boundaries[word_runs]
    lengths = boundaries[word_runs + 1] - boundaries[word_runs]
    vocab, word_ids = Ragged(
        characters.values[scripts != _NO_LETTER], lengths_to_offsets(lengths)
    ).distinct()
    offsets = np.searchsorted(starts, characters.offsets)
    return _Words(
        offsets,
        starts - np.repeat(characters.starts, np.diff(offsets)),
        lengths,
        word_ids,
        vocab,
    )


@cache
def _script_table() -> np.ndarray:
    """Build a lookup table from code point to script, using the ranges in the Unicode database."""
    all_chars = (
        np.arange(CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.full(CODE_POINTS, _NO_LETTER, np.uint8)
    script_pattern = regex.compile(
        "|".join(rf"(\p{{Script={script}}}+)" for script in SCRIPTS)
    )
    for letters in regex.finditer(r"\p{L}+", all_chars):
        table[letters.start() : letters.end()] = _OTHER_SCRIPT
        for match in script_pattern.finditer(all_chars, *letters.span()):
            table[match.start() : match.end()] = match.lastindex
    for marks in regex.finditer(r"\p{M}+", all_chars):
        table[marks.start() : marks.end()] = _MARK
    return table
