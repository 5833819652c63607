"""Bottom-k sampling selects the rows with the lowest hashes while shuffling few other rows."""

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.sampling import bottom_k_sample


def make_sampling_keys(spark, count):
    return spark.range(count, numPartitions=20).select(F.xxhash64("id").alias("lot"))


@pytest.mark.parametrize(
    ("count", "size"), [(0, 10), (7, 10), (20_000, 1), (20_000, 500)]
)
def test_sample_returns_smallest_keys_in_order(spark, count, size):
    keys_df = make_sampling_keys(spark, count)
    assert bottom_k_sample(keys_df, size).collect() == sorted(keys_df.collect())[:size]


def test_sort_input_size_is_independent_of_table_size(spark, monkeypatch):
    keys_df = make_sampling_keys(spark, 1_000_000)
    monkeypatch.setattr(type(keys_df), "limit", lambda self, size: self)
    assert 500 < bottom_k_sample(keys_df, 500).count() < 1300
