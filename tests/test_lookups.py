"""Tests for point lookups and the exported stats and recommendation responses."""

import json

import pytest
from pyspark.sql import functions as F

from shelfrank.errors import NotFound
from shelfrank.operators import lookups
from shelfrank.plans.exports import export_responses, export_stats
from shelfrank.schemas import RECOMMENDATIONS_SCHEMA
from tests.support import make_df, may, sort_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def store(spark):
    rows = [
        (may(31), "A", "p1", 1, "top_products"),
        (may(31), "A", None, 2, "top_ctr"),
        (may(31), "A", "p1", 1, "top_ctr"),
        (may(30), "B", "p7", 1, "top_products"),
        (may(30), "B", "p8", 1, "top_ctr"),
        (may(24), "A", "p2", 1, "top_products"),
        (may(24), "A", "p2", 2, "top_ctr"),
        (may(23), "A", "p3", 1, "top_products"),
        (may(23), "A", "p3", 1, "top_ctr"),
        (may(23), "E", "p5", 1, "top_ctr"),
    ]
    return make_df(spark, RECOMMENDATIONS_SCHEMA, rows)


def test_current_list_is_sorted_by_rank(store):
    assert lookups.get_current_list(store, "A", "top_ctr").collect() == [
        ("p1", 1),
        (None, 2),
    ]


# The SQL injection and wildcard IDs are synthetic test values.
@pytest.mark.parametrize(
    ("advertiser", "model"),
    [
        ("B", "top_ctr"),
        ("A", "top_CTR"),
        ("a", "top_ctr"),
        ("' OR '1'='1", "top_ctr"),
        ("%", "top_ctr"),
    ],
)
def test_lookup_raises_not_found_without_match_on_latest_date(store, advertiser, model):
    with pytest.raises(NotFound):
        lookups.get_current_list(store, advertiser, model)


def test_history_spans_eight_days_and_keeps_duplicates(store):
    assert lookups.history(store, "A").collect() == [
        ("2023-05-24", "p2", 1),
        ("2023-05-24", "p2", 2),
        ("2023-05-31", "p1", 1),
        ("2023-05-31", "p1", 1),
        ("2023-05-31", None, 2),
    ]
    with pytest.raises(NotFound):
        lookups.history(store, "E")


def test_exported_overlap_uses_response_field_names(store, tmp_path):
    export_stats(store, str(tmp_path), days=0)
    lines = [
        line
        for path in tmp_path.glob("product_overlapping/*.json")
        for line in path.read_text().splitlines()
    ]
    assert lines == [
        '{"date":"2023-05-31","advertiser_id":"A","qty_product_overlapping":1}'
    ]


def test_response_bodies_round_trip_to_stored_rows(awkward):
    store = awkward["recommendations"]
    parsed = [
        (
            may(31),
            document.advertiser_id,
            entry["product_id"],
            entry["ranking"],
            document.model,
        )
        for document in lookups.build_response_documents(store).collect()
        for entry in json.loads(document.body)
    ]
    assert sort_rows(parsed) == [
        row
        for row in collect_sorted_rows(store)
        if row[0] == may(31) and None not in (row[1], row[4])
    ]


def test_large_response_body_is_exported_without_truncation(spark, tmp_path):
    single_row_df = make_df(
        spark, RECOMMENDATIONS_SCHEMA, [(may(31), "A", "x" * 250, 1, "top_ctr")]
    )
    duplicated_df = single_row_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    ).drop("copy")
    exported = export_responses(duplicated_df, str(tmp_path))
    assert exported.select("entries", F.json_array_length("body")).collect() == [
        (100_000, 100_000)
    ]
