"""Token counts, encodings and decodings match the reference tokenizer libraries."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfrank.llm import queries
from shelfrank.llm.chunked_bpe import ChunkCodec, decode, encode
from shelfrank.llm.merging import MAX_VECTORIZED_LENGTH, MERGE_TOMBSTONE, MergeRules
from shelfrank.llm.ragged import Ragged
from shelfrank.llm.token_counts import PieceCounter, count_tokens
from shelfrank.llm.word_encoder import WordEncoder
from tests.llm.samples import (
    assert_columns_preserved,
    generate_edge_case_rows,
    documents,
    generate_fuzz_texts,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df, get_executed_plan


@pytest.fixture(scope="module")
def pieces(vocabularies):
    return SentencePieceProcessor(
        model_file=str(vocabularies / queries.PIECE_TOKENIZER)
    )


@pytest.fixture(scope="module")
def byte_level(vocabularies):
    return Tokenizer.from_file(str(vocabularies / queries.BYTE_TOKENIZER))


def codec(vocabularies, chunk_bytes=256, cache_bytes=1 << 20):
    return ChunkCodec(
        (vocabularies / queries.BYTE_TOKENIZER).read_bytes(), chunk_bytes, cache_bytes
    )


def encode_texts(encoder, texts):
    return (
        encoder.encode(Ragged.of_texts(pa.array(texts, pa.string())))
        .to_lists()
        .to_pylist()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "length", [9, MAX_VECTORIZED_LENGTH, MAX_VECTORIZED_LENGTH + 1]
)
def test_bpe_merges_lowest_rank_first_with_leftmost_tiebreak(length):
    rng = random.Random(length)
    rules = {
        (rng.randrange(6), rng.randrange(6)): (rng.randrange(4), rng.randrange(6))
        for _ in range(15)
    }
    sequences = [
        [rng.randrange(6) for _ in range(size)] for size in (0, 1, length, length, 2)
    ]
    offsets = np.cumsum([0, *map(len, sequences)])
    merged = MergeRules(rules).apply(Ragged(np.array(sum(sequences, [])), offsets))
    for symbols in sequences:
        while candidates := [
            (rules[pair][0], i)
            for i, pair in enumerate(zip(symbols, symbols[1:]))
            if pair in rules
        ]:
            pos = min(candidates)[1]
            symbols[pos : pos + 2] = [rules[symbols[pos], symbols[pos + 1]][1]]
    assert (
        Ragged(merged, offsets).where(merged != MERGE_TOMBSTONE).to_lists().to_pylist()
        == sequences
    )


def test_unicode_tokenization_matches_reference_libraries(
    vocabularies, pieces, byte_level
):
    counter = PieceCounter((vocabularies / queries.PIECE_TOKENIZER).read_bytes())
    chunk_codec = codec(vocabularies, 4)
    tokenizer_json = (vocabularies / queries.WORD_TOKENIZER).read_bytes()
    word_encoder = WordEncoder(tokenizer_json)
    word_level = Tokenizer.from_buffer(tokenizer_json)

    def assert_matches_reference(texts):
        batch = pa.array(texts, pa.string())
        assert counter.count(batch).tolist() == [
            len(pieces.encode(text)) for text in texts
        ]
        assert encode_texts(chunk_codec, texts) == [
            byte_level.encode(text).ids for text in texts
        ]
        assert word_encoder.encode(batch).to_lists().to_pylist() == [
            word_level.encode(text).ids for text in texts
        ]

    assert_matches_reference(
        [
            *generate_fuzz_texts(3000),
            *(f"x{chr(codepoint)}'s {chr(codepoint)}" for codepoint in range(0x600)),
        ]
    )
    settings(deadline=None, database=None)(
        given(st.lists(st.text(), min_size=1))(assert_matches_reference)
    )()


def test_count_tokens_handles_edge_case_rows(spark, vocabularies, pieces):
    rows = generate_edge_case_rows()
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        vocabularies / queries.PIECE_TOKENIZER,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(pieces.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert_columns_preserved(counts_df, ["n_bytes", "n_tokens"])


def test_invalid_utf8_is_read_as_replacement_characters(spark, vocabularies, pieces):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    counts_df = count_tokens(invalid_df, vocabularies / queries.PIECE_TOKENIZER)
    assert_rows(counts_df.drop("text"), [(5, len(pieces.encode("a�b")))])


def test_corpus_token_counts_use_single_pass_without_shuffle(
    spark, corpus_dir, corpus_texts, pieces
):
    result = queries.token_counts(spark, corpus_dir)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    sizes = {
        doc_id: (len(text.encode()), len(pieces.encode(text)))
        for doc_id, text in corpus_texts.items()
    }
    assert_rows(
        result, [(doc_id, *size, size[1] > 4096) for doc_id, size in sizes.items()]
    )


@pytest.mark.parametrize("chunk_bytes", [1, 5, 64])
def test_encoding_is_independent_of_chunk_boundaries(
    vocabularies, byte_level, chunk_bytes
):
    texts = [
        generate_prose(500),
        generate_prose(500).replace(" ", ""),
        "xy" + "=" * 999,
        "ab" * 700,
        "中文😀" * 90,
        *generate_fuzz_texts(200),
    ]
    assert encode_texts(codec(vocabularies, chunk_bytes, 2000), texts) == [
        byte_level.encode(text).ids for text in texts
    ]


def test_shared_passage_reuses_cached_chunks_at_any_offset(vocabularies):
    encoder = codec(vocabularies)
    passage = generate_prose(5000)
    encode_texts(encoder, [passage])
    initial_chunk_count = encoder.chunks_encoded
    encode_texts(
        encoder,
        [
            f"{generate_prose(num_words, num_words)} {passage}"
            for num_words in range(1, 11)
        ],
    )
    assert encoder.chunks_seen > 10 * initial_chunk_count > 500
    assert encoder.chunks_encoded - initial_chunk_count <= 30


def test_encode_decode_round_trips_edge_case_rows(spark, vocabularies, byte_level):
    rows = generate_edge_case_rows()
    path = vocabularies / queries.BYTE_TOKENIZER
    result = decode(
        encode(with_conflicting_columns(documents(spark, rows)), path), path
    )
    expected = [
        (doc_id, byte_level.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_rows(result.select("doc_id", "ids", "decoded"), expected)
    assert_columns_preserved(result, ["ids"])


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, vocabularies, byte_level
):
    rng = random.Random(0)
    sequences = [
        [rng.choice([rng.randrange(256), 50256, 60000]) for _ in range(9)]
        for _ in range(200)
    ]
    df = make_df(
        spark,
        "n long, ids array<int>",
        [*enumerate(sequences), (-1, None), (-2, [None, 64, -1]), (-3, [])],
    )
    expected = [
        *enumerate(byte_level.decode_batch(sequences, skip_special_tokens=False)),
        (-1, ""),
        (-2, "a"),
        (-3, ""),
    ]
    assert_rows(decode(df, vocabularies / queries.BYTE_TOKENIZER).drop("ids"), expected)


def test_corpus_encoding_digests_match_reference(
    spark, corpus_dir, corpus_texts, byte_level
):
    ids = {doc_id: byte_level.encode(text).ids for doc_id, text in corpus_texts.items()}
    expected = [
        (i, len(ids[i]), sha256(",".join(map(str, ids[i]))), sha256(corpus_texts[i]))
        for i in ids
    ]
    assert_rows(queries.encoding_digests(spark, corpus_dir), expected)


def test_encode_rejects_non_byte_level_tokenizer(spark, vocabularies):
    with pytest.raises(ValueError, match="byte-level"):
        encode(documents(spark, []), vocabularies / queries.WORD_TOKENIZER)
