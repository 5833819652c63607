"""Tests that skew handling distributes hot keys across partitions without changing results."""

import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfrank.operators.concordance import count_concordance
from shelfrank.operators.events import sort_by_date
from shelfrank.operators.ranking import rank_all, top_k
from shelfrank.operators.skew import fits_broadcast, join_lookup, join_salted
from shelfrank.queries import (
    evaluation,
    evaluation_sql,
    lookups,
    lookups_sql,
    rankings,
    rankings_sql,
)
from shelfrank.schemas import CSV_OBJECTS_SCHEMA
from shelfrank.sources.uploads import parse_lines
from tests.support import (
    NO_BROADCAST,
    NO_COALESCING,
    assert_matches_sql,
    assert_rows,
    make_df,
    may,
    get_executed_plan,
    collect_sorted_rows,
    settings,
)


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 40% of rows share one advertiser ID and another 40% have a null ID."""
    advertiser_col = F.when(F.col("id") % 5 < 2, "hot").when(
        F.col("id") % 5 == 2, (F.col("id") % 50).cast("string")
    )
    return spark.range(6000, numPartitions=16).select(
        advertiser_col.alias("advertiser_id"),
        F.col("id").cast("string").alias("product_id"),
        (F.col("id") % 7).alias("score"),
    )


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        "advertiser_id string, note int",
        [("hot", 1), ("hot", 2), ("7", 3), ("x", 4), (None, 5)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    salted_df = join_salted(skewed, lookup, ["advertiser_id"], how, rows_per_slice=100)
    assert_rows(
        salted_df, collect_sorted_rows(skewed.join(lookup, "advertiser_id", how))
    )


@pytest.mark.parametrize(
    "columns",
    [["advertiser_id", "product_id"], ["advertiser_id"]],
    ids=["distinct", "copies"],
)
def test_salted_join_distributes_hot_keys_across_partitions(
    spark, skewed, lookup, columns
):
    df = skewed.select(columns)
    unique_lookup_df = lookup.where("note <> 2")
    with settings(spark, NO_BROADCAST | NO_COALESCING):
        assert (
            get_max_partition_fraction(
                df.join(unique_lookup_df, "advertiser_id", "left")
            )
            >= 0.4
        )
        assert (
            get_max_partition_fraction(
                join_salted(
                    df, unique_lookup_df, ["advertiser_id"], "left", rows_per_slice=20
                )
            )
            < 0.3
        )


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, lookup):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert fits_broadcast(lookup)
        assert not fits_broadcast(lookup.withColumn("wide", F.repeat(F.lit("x"), 500)))
        assert "SortMergeJoin" not in get_executed_plan(
            join_lookup(skewed, lookup, ["advertiser_id"])
        )
        assert "SortMergeJoin" in get_executed_plan(
            join_lookup(skewed, skewed.select("product_id"), ["product_id"])
        )


def test_rank_all_matches_window_functions(spark, skewed):
    df = skewed.dropna()
    advertiser_window = Window.partitionBy("advertiser_id")
    rank_window = advertiser_window.orderBy(F.desc("score"), "product_id")
    sum_cols = [
        F.sum("score").over(window) for window in (rank_window, advertiser_window)
    ]
    expected_df = df.select("*", F.row_number().over(rank_window), *sum_cols)
    with settings(spark, NO_COALESCING):
        assert_rows(
            rank_all(df, ["advertiser_id"], "score"), collect_sorted_rows(expected_df)
        )


def test_top_k_is_exact_for_large_k(skewed):
    rank_col = F.row_number().over(
        Window.partitionBy("advertiser_id").orderBy(F.desc("score"), "product_id")
    )
    expected_df = skewed.withColumn("ranking", rank_col).where("ranking <= 1500")
    assert_rows(
        top_k(skewed, ["advertiser_id"], "score", 1500),
        collect_sorted_rows(expected_df),
    )


@pytest.mark.parametrize(
    ("low", "high"), [(1, 20), (25, 40), (-50, 3000), (-(2**31), 2**31 - 1)]
)
def test_concordance_matches_brute_force(spark, low, high):
    rng = random.Random(high)
    points = [(rng.randint(low, high), rng.randint(low, high)) for _ in range(300)]
    delta_products = [
        (x1 - x2) * (y1 - y2) for (x1, y1), (x2, y2) in combinations(points, 2)
    ]
    extra_rows = [("long", None, 1), ("short", 1, 2), ("short", 2, 1)]
    df = make_df(
        spark,
        "list string, a int, b int",
        [("long", *point) for point in points] + extra_rows,
    )
    expected = [
        (
            "long",
            sum(p > 0 for p in delta_products),
            sum(p < 0 for p in delta_products),
        ),
        ("short", 0, 1),
    ]
    assert_rows(count_concordance(df, ["list"], "a", "b"), expected)


def test_large_file_is_parsed_in_parallel(spark):
    body = "advertiser_id,product_id,date\n" + "A,p1,2023-05-01\n" * 80_000
    with settings(spark, NO_COALESCING):
        assert (
            get_max_partition_fraction(
                parse_lines(
                    make_df(
                        spark,
                        CSV_OBJECTS_SCHEMA,
                        [("big", "product_views", None, body)],
                    )
                )
            )
            < 0.3
        )


def test_skewed_date_is_sorted_in_parallel(spark, tmp_path):
    log_df = spark.range(4000, numPartitions=16).select(
        F.lit("A").alias("advertiser_id"), F.lit(may(1)).alias("date")
    )
    with settings(spark, NO_COALESCING):
        sort_by_date(log_df).write.parquet(str(tmp_path / "sorted"))
    assert len(list(tmp_path.glob("sorted/*.parquet"))) >= 4


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (rankings.rankings_with_metrics, rankings_sql.RANKINGS_WITH_METRICS),
        (rankings.tied_best_products, rankings_sql.TIED_BEST_PRODUCTS),
        (lookups.replay_requests, lookups_sql.REPLAY_REQUESTS),
        (evaluation.ranking_changes, evaluation_sql.RANKING_CHANGES),
    ],
    ids=["rankings", "ties", "replay", "changes"],
)
def test_query_matches_sql_with_broadcast_disabled(spark, awkward_dir, query, sql):
    with settings(spark, NO_BROADCAST):
        assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
