"""Tests that each pipeline stage's output feeds the next and that all queries handle empty tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from shelfrank.llm import queries
from shelfrank.llm.__main__ import main
from shelfrank.workspace import materialize
from tests.llm.samples import (
    generate_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, settings

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def write_corpus(data_dir, texts=(), labels=()):
    rows_by_table = {
        "documents": [(*row, None, "web", None) for row in texts],
        "labels": labels,
        "embeddings": [],
    }
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), rows_by_table[name]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_stages(spark, data_dir):
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == queries.read(spark, data_dir, "documents").dtypes
        docs = materialize(stage(spark, with_conflicting_columns(docs), data_dir), name)
        yield docs.collect()


def test_each_stage_applies_its_transformation(spark, tmp_path, vocabularies):
    clean_texts = {doc_id: generate_prose(200, doc_id) for doc_id in range(30)}
    # The spam and the password are synthetic test data.
    spam_texts = {doc_id: f"WIN {doc_id}!!! $$$ " * 80 for doc_id in range(30, 50)}
    unique_text = generate_prose(200, 77)
    injected_texts = {
        60: clean_texts[1],
        61: clean_texts[2] + " more",
        62: f"{unique_text}|{clean_texts[3][:400]}",
        63: f"{unique_text[::-1]} passwd=hunter22",
    }
    labels = [(doc_id, int(doc_id in clean_texts), 0) for doc_id in range(45)]
    data_dir = write_corpus(
        tmp_path, (clean_texts | spam_texts | injected_texts).items(), labels
    )
    *stage_outputs, pieces = run_stages(spark, data_dir)
    filtered, deduplicated, trimmed, redacted = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs
    )
    assert filtered == clean_texts | injected_texts
    assert deduplicated == clean_texts | {
        62: injected_texts[62],
        63: injected_texts[63],
    }
    assert trimmed == deduplicated | {62: f"{unique_text}|"}
    assert redacted == trimmed | {63: f"{unique_text[::-1]} passwd=[REDACTED]"}
    assert all(row.n_chars == len(row.text) for row in stage_outputs[-1])
    assert {piece.doc_id for piece in pieces} == set(redacted)


def test_all_stages_handle_edge_case_rows(spark, tmp_path, vocabularies):
    rows = generate_edge_case_rows()
    filtered, deduplicated, _, redacted, pieces = run_stages(
        spark, write_corpus(tmp_path, rows)
    )
    assert len(filtered) == len(rows) > len(deduplicated)
    assert {(0, None), (1, ""), (None, None), rows[-1]} <= {row[:2] for row in redacted}
    assert sum(piece.start == 0 for piece in pieces) == len(redacted)


def test_run_deletes_intermediate_outputs_and_preserves_input(
    spark, tmp_path, vocabularies, monkeypatch
):
    data_dir = write_corpus(tmp_path, [(1, generate_prose(50))])
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "shelfrank.workspace.shared_folder", lambda spark: str(shared_dir)
    )
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, data_dir).collect()
    } == {1}
    assert [
        name for name, _ in corpus_pipeline.STAGES if any(shared_dir.rglob(f"{name}-*"))
    ] == ["packing"]
    assert queries.read(spark, data_dir, "documents").count() == 1


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_returns_no_rows_for_empty_tables(spark, tmp_path, vocabularies, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_query_result(spark, tmp_path, vocabularies):
    with settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(
            [
                "token_counts",
                "--data",
                write_corpus(tmp_path, [(7, "the")]),
                "--output",
                str(tmp_path / "counts"),
            ]
        )
    assert spark.read.parquet(str(tmp_path / "counts")).collect() == [(7, 3, 1, False)]
