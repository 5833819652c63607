"""Tests for the quality classifier, which learns passage attention from document-level labels alone."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.attention import GatedAttention
from shelfrank.llm.quality import filter_by_quality, score_quality, train_quality_model
from shelfrank.llm.ragged import Ragged
from tests.llm.samples import (
    assert_columns_preserved,
    generate_edge_case_rows,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df

# Synthetic spam text.
SPAM = " WIN!!! $$$ CLICK" * 40
LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            generate_prose(300, doc_id)
            + SPAM * (doc_id % 2)
            + generate_prose(300, -doc_id),
        )
        for doc_id in range(100, 160)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows] + [
        (None, 1),
        (100, None),
        (100, 1),
        (0, 0),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + rows[:2] + generate_edge_case_rows())
    )
    return train_quality_model(
        docs, with_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    bags = Ragged(rng.normal(size=(9, 5)), np.array([0, 1, 5, 9]))
    labels = np.array([1.0, 0.0, 1.0])
    shapes = {
        name: value.shape
        for name, value in GatedAttention.fit(bags, labels).weights.items()
    }
    model = GatedAttention(
        np.zeros(5), {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}
    )

    def compute_loss(name, delta):
        scores = (
            GatedAttention(
                model.centre, model.weights | {name: model.weights[name] + delta}
            )
            .forward(bags)
            .scores
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-4
        )


def test_attention_detects_spam_at_end_of_long_text(spark, model):
    clean_text = generate_prose(3000, 7)
    clean_row, spam_row = (
        score_quality(
            documents(spark, [(1, clean_text), (2, clean_text + SPAM)]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert clean_row.score > 0.9 and spam_row.score < 0.3
    assert len(spam_row.attention) > 30 and sum(spam_row.attention[-2:]) > 0.5


def test_scores_all_edge_case_rows(spark, model):
    rows = generate_edge_case_rows()
    result = score_quality(with_conflicting_columns(documents(spark, rows)), model)
    scored_rows = result.select("text", "score", "attention").collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1, abs=1e-3)
        for row in scored_rows
    )
    assert np.ptp([row.score for row in scored_rows if not row.text]) < 1e-5
    assert_columns_preserved(result, ["score", "attention"])


def test_filter_preserves_columns_of_retained_rows(spark, model):
    filtered_df = filter_by_quality(
        with_conflicting_columns(
            documents(spark, [(1, generate_prose(300)), (2, SPAM)])
        ),
        model,
        0.3,
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]
    assert_columns_preserved(filtered_df, [])


def test_score_defaults_to_one_half_without_labels(spark, caplog):
    docs = documents(spark, [(1, generate_prose(50))])
    assert (
        score_quality(
            docs, train_quality_model(docs, make_df(spark, LABELS_SCHEMA, []))
        )
        .first()
        .score
        == 0.5
    )
    assert "no labelled document" in caplog.text


def test_held_out_accuracy(spark, corpus_dir):
    result = queries.quality_scores(spark, corpus_dir).join(
        queries.read(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        result.where("held_out").groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.25
