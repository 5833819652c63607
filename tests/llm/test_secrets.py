"""Tests for pattern-based and novelty-based secret detection. All credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest

from shelfrank.llm import queries
from shelfrank.llm.novelty import novelty_score
from shelfrank.llm.secret_scan import find_secrets, redact_secrets, scan_secrets
from tests.llm.samples import (
    assert_columns_preserved,
    generate_edge_case_rows,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows


def generate_random_string(
    length, seed=0, alphabet=string.ascii_letters + string.digits
):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def found(text):
    return [
        (secret.kind, text[secret.start : secret.end]) for secret in find_secrets(text)
    ]


def find_spans_by_pattern(text):
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_regex, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *m.span())
        for kind, regex, group, min_len in patterns
        for m in re.finditer(regex, text)
        if len(m[group]) >= min_len
    ]
    return sorted(spans, key=lambda span: span[1])


def test_patterns_match_leftmost_and_drop_short_matches():
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "abc",
        "AKIA",
        "0123456789ab",
        "ABCD1234",
        " ",
        "é",
        "\n",
    ]
    rng = random.Random(0)
    for text in ("".join(rng.choices(fragments, k=25)) for _ in range(2000)):
        assert [
            secret[:3] for secret in find_secrets(text) if secret.kind != "novel"
        ] == find_spans_by_pattern(text)


@pytest.mark.parametrize(
    "place",
    ["Authorization: Bearer {}", "db://admin:{}@host/db", "My signing key is {}."],
)
def test_random_strings_in_sensitive_contexts_are_flagged_as_novel(place):
    secrets = [generate_random_string(24, seed) for seed in range(100)]
    assert (
        sum(
            found(f"{generate_prose(90)} {place.format(secret)}") == [("novel", secret)]
            for secret in secrets
        )
        >= 95
    )


def test_known_prefixes_and_pem_blocks_are_detected_without_context():
    body = "\n".join(generate_random_string(64, seed) for seed in range(20))
    assert found(f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----") == [
        ("novel", body)
    ]
    assert found(f"use ghp_{generate_random_string(36)} here") == [
        ("novel", f"ghp_{generate_random_string(36)}")
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Bearer YOUR_ACCESS_TOKEN_HERE",
        "the key is xxxxxxxxxxxxxxxxxxxxxxxx",
        "session = AuthenticationProviderFactory.create_default_instance()",
        f"the parcel number is {generate_random_string(24)}",
    ],
)
def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(text):
    assert found(text) == []


def test_context_lowers_novelty_but_exact_repeats_do_not():
    first = generate_random_string(16, 1)
    second = generate_random_string(16, 2)
    assert (
        novelty_score(first + second, "")
        > 0.8
        > 0.4
        > novelty_score(first + second, f"{second}({first})")
    )
    assert (
        found(f"key {first}{second} or key {first}{second}")
        == [("novel", first + second)] * 2
    )


def test_scan_finds_secrets_at_end_of_edge_case_rows(spark):
    rows = [
        (doc_id, text and text + " 😀 passwd=hunter22")
        for doc_id, text in generate_edge_case_rows()
    ]
    result = scan_secrets(with_conflicting_columns(documents(spark, rows)))
    scanned = result.collect()
    assert len(scanned) == len(rows)
    assert all(row.secrets == find_spans_by_pattern(row.text or "") for row in scanned)
    assert all(
        row.secrets[-1] == ("assign", len(row.text) - 15, len(row.text))
        for row in scanned
        if row.text
    )
    assert_columns_preserved(result, ["secrets"])


def test_redaction_masks_only_secret_values(spark):
    hex_token = generate_random_string(40, alphabet="0123456789abcdef")
    rows = [
        (1, f'é token = "{hex_token}" and AKIA{"A" * 16}.'),
        (2, None),
        (3, "a token"),
        (4, ""),
    ]
    result = redact_secrets(with_conflicting_columns(documents(spark, rows)))
    assert_rows(
        result.select("doc_id", "text"),
        [(1, 'é token = "[REDACTED]" and [REDACTED].'), *rows[1:]],
    )
    assert_columns_preserved(result, [])


def test_corpus_findings_match_reference_patterns(spark, corpus_dir, corpus_texts):
    rows = queries.secret_findings(spark, corpus_dir).collect()
    assert len(rows) == len(corpus_texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_spans_by_pattern(corpus_texts[row.doc_id])
        kinds = [span[0] for span in spans]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(map(kinds.count, ["assign", "access", "hex"]))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
