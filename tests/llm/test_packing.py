"""Tests that sequence packing includes every token exactly once, with little padding."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfrank.llm import queries
from shelfrank.llm.packing import (
    Piece,
    assemble_sequences,
    pack_harmonic_bins,
    pack_sequences,
    piece_lengths,
)
from tests.llm.samples import (
    generate_edge_case_rows,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_bins_of_class_k_hold_k_pieces():
    lengths = [70, 40, 30, 50, 26, 33, 60, 34, 45]
    bins = pack_harmonic_bins(
        (Piece(0, 0, length, length, b"") for length in lengths), capacity=100
    )
    assert [[piece.length for piece in pieces] for pieces in bins] == [
        [70],
        [40, 50],
        [30, 26, 33],
        [60],
        [34, 45],
    ]


def test_splits_documents_only_as_needed_for_padding_limit():
    assert list(piece_lengths(5000, 2048, max_padding=1)) == [2048, 2048, 904]
    assert list(piece_lengths(1020, 2048, max_padding=0.01)) == [1020]
    assert list(piece_lengths(1530, 2048, max_padding=0.01)) == [1024, 506]
    assert all(
        sum(piece_lengths(token_count, 7, 0)) == token_count
        for token_count in range(1, 40)
    )


def test_packs_entire_corpus_with_little_padding(
    spark, corpus_dir, corpus_texts, vocabularies
):
    tokenizer = Tokenizer.from_file(str(vocabularies / queries.WORD_TOKENIZER))
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 1], "<u4")
        for doc_id, text in corpus_texts.items()
    }
    result = queries.packed_pieces(spark, corpus_dir)
    pieces = result.collect()
    packed_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048
    assert "Exchange" not in get_executed_plan(result)


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_packs_all_edge_case_rows(spark, vocabularies, name):
    rows = generate_edge_case_rows()
    tokenizer = Tokenizer.from_file(str(vocabularies / name))
    pieces = pack_sequences(
        with_conflicting_columns(documents(spark, rows)).repartition(3),
        vocabularies / name,
        1,
        capacity=500,
    ).collect()
    expected = defaultdict(list)
    actual = defaultdict(list)
    for doc_id, text in rows:
        expected[doc_id] += [*tokenizer.encode(text or "").ids, 1]
    for piece in pieces:
        actual[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {key: sorted(ids) for key, ids in actual.items()} == {
        key: sorted(ids) for key, ids in expected.items()
    }
    assert max(get_sequence_lengths(pieces)) <= 500


def test_sequences_are_independent_of_input_order(spark, vocabularies):
    rows = [(number // 2, generate_prose(number, number)) for number in range(60)]
    orderings = (rows, random.Random(0).sample(rows, len(rows)))
    original_df, permuted_df = (
        pack_sequences(
            documents(spark, ordering).coalesce(1), queries.WORD_TOKENIZER, 1, 64
        )
        for ordering in orderings
    )
    assert collect_sorted_rows(original_df) == collect_sorted_rows(permuted_df)


def test_sequence_ids_remain_unique_after_coalesce(spark, vocabularies):
    docs = documents(spark, [(doc_id, "a") for doc_id in range(30)]).repartition(
        3, "doc_id"
    )
    assert (
        len(
            get_sequence_lengths(
                pack_sequences(docs, queries.WORD_TOKENIZER, 1).coalesce(1).collect()
            )
        )
        == 3
    )


def test_assembled_sequences_are_padded(spark, vocabularies):
    pieces = pack_sequences(
        documents(spark, [(1, "!"), (2, None)]).coalesce(1),
        queries.BYTE_TOKENIZER,
        end_id=9,
        capacity=100,
    )
    (sequence,) = assemble_sequences(pieces, pad_id=7, capacity=100).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [0, 9, 9] + [7] * 97
    assert sequence.piece_lengths == [2, 1]
