"""Intermediate steps from raw logs to rankings, for tracing how a product got its rank."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.constants import CLICK, IMPRESSION, LIST_LENGTH, TOP_PRODUCTS
from shelfrank.functions.dates import in_window
from shelfrank.operators import events, models, ranking
from shelfrank.operators.skew import join_lookup
from shelfrank.plans.daily import date_range
from shelfrank.queries.defaults import RUN_DATE, WEEK_BEFORE_RUN
from shelfrank.schemas import ADVERTISER_KEY, PRODUCT_KEY
from shelfrank.sources.inputs import Inputs
from shelfrank.workspace import materialize


def active_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter product views to active advertisers."""
    inputs = Inputs(spark, data_dir)
    return events.filter_active(inputs["product_views"], inputs["advertiser_ids"])


def listed_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ad log to the active list, counting duplicate listings in ``times_listed`` to avoid join fan-out."""
    inputs = Inputs(spark, data_dir)
    listing_counts_df = (
        inputs["advertiser_ids"]
        .groupBy(*ADVERTISER_KEY)
        .agg(F.count("*").alias("times_listed"))
    )
    return join_lookup(inputs["ads_views"], listing_counts_df, ADVERTISER_KEY)


def views_in_window(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Filter product views to the run date's trailing window."""
    return Inputs(spark, data_dir)["product_views"].where(in_window(run_date))


def views_up_to_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product views dated on or before the current date."""
    return Inputs(spark, data_dir)["product_views"].where(
        F.col("date") <= F.current_date()
    )


def views_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the view log by ascending date, matching the export order."""
    return events.sort_by_date(Inputs(spark, data_dir)["product_views"])


def ad_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ad log columns needed to compute all-time CTR."""
    return Inputs(spark, data_dir)["ads_views"].select(*PRODUCT_KEY, "type")


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ad events to clicks. The match is exact, so ``Click`` is excluded."""
    return Inputs(spark, data_dir)["ads_views"].where(F.col("type") == CLICK)


def view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per product, excluding rows with a null date."""
    return events.totals(events.view_events(Inputs(spark, data_dir)["product_views"]))


def ad_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions and clicks for each product that has either."""
    return events.totals(events.ad_events(Inputs(spark, data_dir)["ads_views"]))


def impression_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impression events per product into an ``impressions`` column."""
    return _count_events_by_product(
        Inputs(spark, data_dir)["ads_views"], IMPRESSION, "impressions"
    )


def impressions_with_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join impression counts to click counts. Clicks are null for products that have none."""
    click_counts_df = _count_events_by_product(
        Inputs(spark, data_dir)["ads_views"], CLICK, "clicks"
    )
    return impression_counts(spark, data_dir).join(
        click_counts_df, list(PRODUCT_KEY), "left"
    )


def impressions_with_zero_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null clicks in the joined counts with 0, so that products without clicks are still ranked."""
    return impressions_with_clicks(spark, data_dir).fillna(0, ["clicks"])


def click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR for every product with impressions, whether or not its advertiser is active."""
    return models.with_ctr(ad_type_counts(spark, data_dir))


def highest_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum product view count per advertiser."""
    return ranking.compute_group_max(
        view_counts(spark, data_dir), ADVERTISER_KEY, "product_views"
    )


def click_rates_with_highest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's CTR with its advertiser's maximum CTR."""
    return ranking.with_group_max(
        materialize(click_rates(spark, data_dir), "rates"), ADVERTISER_KEY, "ctr"
    )


def most_viewed_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's most viewed product, including ties."""
    counts_df = materialize(view_counts(spark, data_dir), "view-counts")
    return ranking.filter_max_with_ties(
        counts_df, ADVERTISER_KEY, "product_views"
    ).select(counts_df.columns)


def most_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's most viewed product, breaking ties by product ID."""
    return ranking.top_k(
        view_counts(spark, data_dir), ADVERTISER_KEY, "product_views", 1
    ).drop("ranking")


def full_view_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by views within each advertiser, with no top-k limit."""
    ranked_df = ranking.rank_all(
        view_counts(spark, data_dir), ADVERTISER_KEY, "product_views"
    )
    return ranked_df.select(*PRODUCT_KEY, "product_views", "ranking")


def cut_view_ranking(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each advertiser's top ``k`` products by all-time views."""
    return ranking.top_k(
        view_counts(spark, data_dir), ADVERTISER_KEY, "product_views", k
    )


def labelled_view_ranking(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the top-k ranking with the ``date`` and ``model`` columns that the store requires."""
    return cut_view_ranking(spark, data_dir).withColumns(
        {"date": F.lit(run_date), "model": F.lit(TOP_PRODUCTS)}
    )


def stacked_rankings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Union the two ranking tasks' outputs by column name, filling missing metric columns with nulls."""
    inputs = Inputs(spark, data_dir)
    return models.union_rankings(
        models.top_products(
            inputs["product_views"], inputs["advertiser_ids"], run_date
        ),
        models.top_ctr(inputs["ads_views"], inputs["advertiser_ids"], run_date),
    )


def backfill_preview(
    spark: SparkSession,
    data_dir: str,
    start_date: date = WEEK_BEFORE_RUN,
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Return the rows that a backfill would publish, without writing them."""
    inputs = Inputs(spark, data_dir)
    return models.recommend_for_dates(
        inputs.events(), inputs["advertiser_ids"], date_range(start_date, end_date)
    )


def _count_events_by_product(
    ads_df: DataFrame, event_type: str, count_col: str
) -> DataFrame:
    filtered_df = ads_df.where(
        (F.col("type") == event_type) & events.all_not_null(PRODUCT_KEY)
    )
    return (
        filtered_df.groupBy(*PRODUCT_KEY).count().withColumnRenamed("count", count_col)
    )
