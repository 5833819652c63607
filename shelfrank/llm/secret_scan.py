"""Detect credentials in text by pattern matching and by finding incompressible strings near sensitive keywords."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.novelty import novelty_score
from shelfrank.llm.tasks import annotate_documents, quoted_col, temp_column_name

# Patterns that identify a secret regardless of context.
SECRET_PATTERNS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
NOVEL = "novel"
SECRET_KINDS = (*SECRET_PATTERNS, NOVEL)
# Indicators of a sensitive context: credential keywords, URL userinfo and well-known token prefixes.
KEYWORD_PATTERN = (
    r"(?i:pass|pwd|secret|token|key|auth|bearer|credential|session|cookie|signature|private|webhook|salt)"
    r"|://[\w.-]{1,64}:|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|sk[-_](?:live|proj)|AIza|ASIA|eyJ|npm_|hf_"
)
MAX_KEYWORD_DISTANCE = 48
MIN_NOVELTY = 0.8

_CONTEXT_LENGTH = 1024
_SECRET_REGEXES = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in SECRET_PATTERNS.items()
}
_KEYWORD_REGEX = re.compile(KEYWORD_PATTERN, re.ASCII)
_CANDIDATE_REGEX = re.compile(
    r"(?<=PRIVATE KEY-----)\s*([\w+/][\w+/=\s]{10,}[\w+/=])|([\w+/][\w+/~$!#%&*^.-]{11,}(?<![.!])=*)",
    re.ASCII,
)
_PREFILTER_PATTERN = "|".join(
    [KEYWORD_PATTERN, SECRET_PATTERNS["access"], SECRET_PATTERNS["hex"]]
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Secret(NamedTuple):
    """A finding with code point offsets, end exclusive. In an assignment, the key name precedes ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def scan_secrets(
    docs: DataFrame, text_column: str = "text", min_novelty: float = MIN_NOVELTY
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each finding, sorted by start, then ``SECRET_KINDS`` order.

    Each of the ``SECRET_PATTERNS`` yields leftmost, non-overlapping matches. In addition, a string of twelve or more
    characters that contains or closely follows a ``KEYWORD_PATTERN`` match is reported as ``novel`` if zstandard,
    primed with the surrounding text and common identifiers, needs at least ``min_novelty`` bytes per input byte.

    Null and empty texts have no findings, long texts are scanned in full, and findings of different kinds may overlap.
    Each input row, including duplicates, produces one output row. An existing ``secrets`` column is replaced.
    """

    def scan_texts(texts: pa.Array) -> pa.StructArray:
        spans = [
            [secret[:3] for secret in secrets]
            for _, secrets in _scan_batch(texts, min_novelty)
        ]
        return pa.StructArray.from_arrays([pa.array(spans, _SPANS_TYPE)], ["secrets"])

    return annotate_documents(
        docs,
        text_column,
        scan_texts,
        "secrets array<struct<kind: string, start: long, end: long>>",
    )


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    mask: str = "[REDACTED]",
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Replace the value of each ``scan_secrets`` finding with ``mask``. Other content and null texts are unchanged."""
    redacted_column = temp_column_name()

    def redact_texts(texts: pa.Array) -> pa.StructArray:
        redacted = [
            _mask_secrets(text, secrets, mask) if secrets else None
            for text, secrets in _scan_batch(texts, min_novelty)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(redacted, pa.string())], [redacted_column]
        )

    result = annotate_documents(
        docs, text_column, redact_texts, f"{redacted_column} string"
    )
    return result.withColumn(
        text_column, F.coalesce(redacted_column, quoted_col(text_column))
    ).drop(redacted_column)


def find_secrets(text: str, min_novelty: float = MIN_NOVELTY) -> list[Secret]:
    """Return the secrets detected in a single text."""
    secrets, covered = [], bytearray(len(text))
    for kind, regex in _SECRET_REGEXES.items():
        for match in regex.finditer(text):
            value_group = match.lastindex or 0
            if len(match[value_group]) >= MIN_ASSIGNED_LENGTH:
                secrets.append(Secret(kind, *match.span(), match.start(value_group)))
                covered[match.start() : match.end()] = b"\1" * len(match[0])
    for match in _CANDIDATE_REGEX.finditer(text):
        candidate, (start, end) = match[match.lastindex], match.span(match.lastindex)
        if 0 in covered[start:end] and _KEYWORD_REGEX.search(
            text, max(start - MAX_KEYWORD_DISTANCE, 0), end
        ):
            # Strip every copy of the candidate from the context, so that a repeated secret does not lower its own score.
            context = text[
                max(start - _CONTEXT_LENGTH, 0) : end + _CONTEXT_LENGTH
            ].replace(candidate, "")
            if novelty_score(candidate, context) >= min_novelty:
                secrets.append(Secret(NOVEL, start, end, start))
    return sorted(
        secrets, key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind))
    )


def _scan_batch(
    texts: pa.Array, min_novelty: float
) -> Iterator[tuple[str, list[Secret]]]:
    """Yield each text with its findings. A single-pass regex prefilter skips texts with no keyword or pattern match."""
    prefilter_matches = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    for text, needs_scan in zip(texts.to_pylist(), prefilter_matches, strict=True):
        yield text, find_secrets(text, min_novelty) if needs_scan else []


def _mask_secrets(text: str, secrets: list[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for secret in sorted(secrets, key=lambda secret: secret.value_start):
        if secret.value_start >= cursor:
            parts += [text[cursor : secret.value_start], mask]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
