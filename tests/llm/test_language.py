"""Tests for span-level language identification trained on labelled texts."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from tests.llm.samples import (
    assert_columns_preserved,
    generate_edge_case_rows,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df

# Synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ren"),
    "bb": ("zug", "ach", "öst", "ung"),
    "cc": ("да", "ни", "ков", "ст"),
}


def generate_text(language, word_count, seed=99):
    return generate_prose(word_count, seed, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(language, 80, seed))
        for seed, language in enumerate(["aa", "aa", "bb", "cc"] * 3)
    ]
    rows += [(None, generate_text("bb", 80)), ("aa", None), ("dd", "123"), ("dd", None)]
    return train_language_model(
        with_conflicting_columns(make_df(spark, "lang string, text string", rows))
    )


def collect_language_predictions(spark, model, *texts):
    return (
        identify_languages(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )


def test_viterbi_score_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, 0, 1, 6, 3, 0, 7, 7, 2])

    def score_path(scores, labels):
        return scores[
            np.arange(len(labels)), list(labels)
        ].sum() - 1.5 * np.count_nonzero(np.diff(labels))

    for scores in rng.integers(-4, 1, (5, offsets[-1], 3)).astype(float):
        labels = viterbi_decode(scores, offsets, 1.5)
        for start, stop in pairwise(np.unique(offsets)):
            best_score = max(
                score_path(scores[start:stop], path)
                for path in product(range(3), repeat=stop - start)
            )
            assert score_path(scores[start:stop], labels[start:stop]) == best_score


def test_splits_multilingual_text_into_spans(spark, model):
    parts = [generate_text("aa", 10), generate_text("bb", 30), generate_text("cc", 8)]
    (row,) = collect_language_predictions(spark, model, "😀 " + ". ".join(parts))
    assert [(row.text[span.start : span.end], span.lang) for span in row.spans] == list(
        zip(parts, SYLLABLES)
    )
    assert row.lang_pred == "bb" and 0.5 < row.score < 0.9


def test_repeated_line_does_not_dominate_prediction(spark, model):
    text = generate_text("bb", 40) + f"\n{generate_text('aa', 6)}" * 100
    rows = identify_languages(
        documents(spark, [(1, text), (2, text)]).coalesce(1), model
    ).collect()
    assert [(row.lang_pred, [span.lang for span in row.spans]) for row in rows] == [
        ("bb", ["bb", "aa"])
    ] * 2
    assert rows[0].score == rows[1].score and rows[0].spans[-1].end == len(text)


def test_single_foreign_word_does_not_switch_language(spark, model):
    (row,) = collect_language_predictions(
        spark, model, f"{generate_text('aa', 10)} zugach {generate_text('aa', 10)}"
    )
    assert [span.lang for span in row.spans] == ["aa"]


def test_falls_back_to_script_for_unseen_letters(spark, model):
    unseen_cyrillic, unknown_script, combining = collect_language_predictions(
        spark, model, "щюж", "αβγ", "́ östung"
    )
    assert model.languages == ("aa", "bb", "cc")
    assert unseen_cyrillic.lang_pred == "cc"
    assert (unknown_script.lang_pred, unknown_script.score) == (
        "aa",
        pytest.approx(1 / 3),
    )
    assert combining.spans == [(2, 9, "bb")]


def test_returns_predictions_for_all_edge_case_rows(spark, model):
    rows = generate_edge_case_rows()
    result = identify_languages(with_conflicting_columns(documents(spark, rows)), model)
    predictions = result.collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred != "und")
            == bool(row.spans)
            == (0 < row.score <= 1)
            == has_letter
        )
    assert_columns_preserved(result, ["score", "spans"])


def test_model_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(
        make_df(spark, "lang string, text string", [(None, "words")])
    )
    assert [
        (row.lang_pred, row.score)
        for row in collect_language_predictions(spark, empty_model, "words")
    ] == [("und", 0)]


def test_held_out_accuracy(spark, corpus_dir):
    result = queries.document_languages(spark, corpus_dir).join(
        queries.read(spark, corpus_dir, "documents"), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    held_out_count, accuracy = (
        result.where("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert held_out_count > 200 and accuracy > 0.97
