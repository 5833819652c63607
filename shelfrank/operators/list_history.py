"""Reports on ranking changes over time and on agreement between the two models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.constants import DAILY_MODELS, TOP_CTR, TOP_PRODUCTS
from shelfrank.functions.nulls import all_not_null
from shelfrank.operators.concordance import count_concordance
from shelfrank.operators.lists import (
    drop_null_rows,
    collect_distinct_dates,
    entries,
    list_dates,
)
from shelfrank.operators.skew import join_lookup
from shelfrank.operators.spreading import repartition_by_keys, estimate_num_partitions
from shelfrank.schemas import (
    ADVERTISER_MODEL_KEY,
    LIST_KEY,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
)
from shelfrank.workspace import materialize


def ranking_changes(store: DataFrame) -> DataFrame:
    """Return products that entered, left or changed rank since the previous list for their advertiser and model.

    Each row is used in two comparisons: as the current ranking for its own list and the previous one for the next.
    """
    date_index = F.array_position("dates", F.col("date")).cast("int") - 1
    list_dates_df = materialize(list_dates(store), "list-dates")
    num_partitions = estimate_num_partitions(store)
    df = join_lookup(
        drop_null_rows(store), list_dates_df, ADVERTISER_MODEL_KEY, tasks=num_partitions
    )
    df = df.withColumns(
        {
            "before": F.get("dates", date_index - 1),
            "after": F.get("dates", date_index + 1),
        }
    )
    date_pairs = F.array(
        _date_pair_struct("date", "before", is_present=True),
        _date_pair_struct("after", "date", is_present=False),
    )
    movement = (
        F.when(F.isnull("previous_ranking"), "entered")
        .when(F.isnull("ranking"), "left")
        .when(F.col("ranking") < F.col("previous_ranking"), "up")
        .when(F.col("ranking") > F.col("previous_ranking"), "down")
    )
    return (
        repartition_by_keys(
            df.drop("dates"), [*ADVERTISER_MODEL_KEY, "product_id"], num_partitions
        )
        .select(*ADVERTISER_MODEL_KEY, "product_id", "ranking", F.inline(date_pairs))
        .where(all_not_null(["date", "previous_date"]))
        .groupBy(*LIST_KEY, "product_id", "previous_date")
        .agg(
            _best_ranking(~F.col("is_present")).alias("previous_ranking"),
            _best_ranking(F.col("is_present")).alias("ranking"),
        )
        .withColumn("movement", movement)
        .where(F.isnotnull("movement"))
    )


def ranking_streaks(store: DataFrame) -> DataFrame:
    """Return each product's streaks in a list, measured in consecutive publication dates, not calendar days.

    Uses gaps and islands: the difference between a date's index among all publication dates and its row number
    among the product's dates is constant within a streak, so it serves as the streak ID.
    """
    calendar_df = collect_distinct_dates(drop_null_rows(store)).select(
        F.posexplode("dates").alias("position", "date"),
        F.array_max("dates").alias("latest"),
    )
    streak_keys = [*ADVERTISER_MODEL_KEY, "product_id"]
    product_row_number = F.row_number().over(
        Window.partitionBy(*streak_keys).orderBy("date")
    )
    return (
        entries(store)
        .join(
            F.broadcast(calendar_df), "date"
        )  # Safe to broadcast: one row per date, regardless of store size.
        .withColumn("streak", F.col("position") - product_row_number)
        .groupBy(*streak_keys, "streak")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("dates"),
            F.min("ranking").alias("best_ranking"),
            F.bool_or(F.col("date") == F.col("latest")).alias("ongoing"),
        )
        .drop("streak")
    )


def model_rank_correlation(store: DataFrame) -> DataFrame:
    """Compute the models' product overlap (Jaccard) and rank correlation (gamma) per date and advertiser."""
    group_keys = ["date", "advertiser_id"]
    rank_pairs_df = materialize(
        repartition_by_keys(
            drop_null_rows(store), PRODUCT_KEY, estimate_num_partitions(store)
        )
        .where(F.col("model").isin(*DAILY_MODELS))
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(
            *[
                _best_ranking(F.col("model") == model).alias(model)
                for model in DAILY_MODELS
            ]
        )
        .drop("product_id"),
        "rank-pairs",
    )
    shared_count = F.count_if(all_not_null(DAILY_MODELS))
    overlap_df = (
        rank_pairs_df.groupBy(*group_keys)
        .agg(
            shared_count.alias("shared_products"),
            (shared_count / F.count("*")).alias("jaccard"),
            F.least(*[F.count(model) for model in DAILY_MODELS]).alias("shorter_list"),
        )
        .where(F.col("shorter_list") > 0)
        .drop("shorter_list")
    )
    concordant = F.col("concordant")
    discordant = F.col("discordant")
    return (
        overlap_df.join(
            count_concordance(rank_pairs_df, group_keys, TOP_PRODUCTS, TOP_CTR),
            group_keys,
            "left",
        )
        .fillna(0, ["concordant", "discordant"])
        .withColumn(
            "correlation",
            F.try_divide(concordant - discordant, concordant + discordant),
        )
    )


def _date_pair_struct(
    date_col: str, previous_date_col: str, is_present: bool
) -> Column:
    return F.struct(
        F.col(date_col).alias("date"),
        F.col(previous_date_col).alias("previous_date"),
        F.lit(is_present).alias("is_present"),
    )


def _best_ranking(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("ranking")))
