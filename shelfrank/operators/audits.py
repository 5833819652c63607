"""Data quality checks for the logs, the active advertiser list and the recommendation store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import (
    BEST_CTR,
    BEST_PRODUCT,
    CLICK,
    DAILY_MODELS,
    HISTORY_DAYS,
    IMPRESSION,
    LIST_LENGTH,
    MAX_TEXT_LENGTH,
    TOP_CTR,
    TOP_PRODUCTS,
)
from shelfrank.functions.dates import DateLike
from shelfrank.functions.nulls import all_not_null
from shelfrank.functions.text import normalize_id
from shelfrank.functions.windows import partition_window
from shelfrank.operators.events import union_datasets
from shelfrank.operators.lists import (
    drop_null_rows,
    entries,
    latest_date,
    filter_latest_date,
)
from shelfrank.operators.ranking import top_k
from shelfrank.operators.skew import join_lookup
from shelfrank.schemas import (
    ADVERTISER_KEY,
    ADVERTISER_MODEL_KEY,
    LIST_KEY,
    PRODUCT_KEY,
    RECOMMENDATIONS_SCHEMA,
)
from shelfrank.workspace import materialize

# Expected product ID format.
_PRODUCT_ID_PATTERN = r"\A[a-z0-9]{6}\z"
# Early runs stored daily lists under the single-product model labels.
_MODEL_LABEL_MAPPING = {BEST_PRODUCT: TOP_PRODUCTS, BEST_CTR: TOP_CTR}


def audit_log_quality(
    views: DataFrame, ads: DataFrame, today: DateLike | None = None
) -> DataFrame:
    """Count rows that are excluded from ranking or invalid for the serving table, per log and advertiser."""
    today = F.current_date() if today is None else F.lit(today)
    is_known_type = F.coalesce(
        F.col("type").isin(IMPRESSION, CLICK), F.col("dataset") == "product_views"
    )
    return (
        union_datasets(product_views=views, ads_views=ads)
        .groupBy("dataset", *ADVERTISER_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("product_id")).alias("null_products"),
            F.count_if(F.isnull("date")).alias("null_dates"),
            F.count_if(F.col("date") > today).alias("future_dates"),
            F.count_if(~is_known_type).alias("other_types"),
            F.count_if(~F.col("product_id").rlike(_PRODUCT_ID_PATTERN)).alias(
                "odd_products"
            ),
            F.count_if(F.length("product_id") > MAX_TEXT_LENGTH).alias("long_products"),
        )
    )


def audit_active_list(
    advertisers: DataFrame, views: DataFrame, ads: DataFrame
) -> DataFrame:
    """Classify each advertiser as ``active``, ``silent``, ``misspelt`` or ``inactive``.

    ``joined_rows`` is the row count of an inner join with the active list, including fan-out from duplicate entries.
    """
    list_count, view_count, ad_count = (
        F.count_if(F.col("dataset") == name) for name in ("listed", "views", "ads")
    )
    counts = (
        union_datasets(listed=advertisers, views=views, ads=ads)
        .where(all_not_null(ADVERTISER_KEY))
        .groupBy(*ADVERTISER_KEY)
        .agg(
            list_count.alias("times_listed"),
            view_count.alias("view_rows"),
            ad_count.alias("ad_rows"),
        )
        .withColumn(
            "joined_rows",
            F.col("times_listed") * (F.col("view_rows") + F.col("ad_rows")),
        )
    )
    normalized_id = normalize_id("advertiser_id").alias("spelling")
    id_lookup = (
        advertisers.select(normalized_id)
        .distinct()
        .withColumn("resembles_listed", F.lit(True))
    )
    status = (
        F.when(F.col("joined_rows") > 0, "active")
        .when(F.col("times_listed") > 0, "silent")
        .when(F.col("resembles_listed"), "misspelt")
        .otherwise("inactive")
    )
    joined = join_lookup(
        counts.select("*", normalized_id), id_lookup, ["spelling"], "left"
    )
    return joined.select(*counts.columns, status.alias("status"))


def audit_store_integrity(store: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the stored lists that fail validation, with the first failed check in ``problem``.

    Rows are pre-aggregated by product to avoid skew from very large lists. Distinct ranks are counted with
    64-bit bitmaps, which adds only one shuffled row for a typical list.
    """
    product_stats = store.groupBy(*LIST_KEY, "product_id").agg(
        F.count("*").alias("copies"),
        F.bool_or(~all_not_null(RECOMMENDATIONS_SCHEMA.names)).alias("has_null"),
    )
    rank_stats = store.groupBy(*LIST_KEY, F.shiftright("ranking", 6).alias("word")).agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, ranking & 63)"))).alias("ranks"),
        F.min("ranking").alias("lowest"),
        F.max("ranking").alias("highest"),
    )
    size = F.sum("copies")
    problem = (
        F.when(F.bool_or("has_null"), "null_value")
        .when(~F.col("model").isin(*DAILY_MODELS), "unknown_model")
        .when(F.max("copies") > 1, "repeated_product")
        .when(
            (F.min("lowest") != 1)
            | (F.max("highest") != size)
            | (F.sum("ranks") != size),
            "bad_ranks",
        )
        .when(size > k, "too_long")
    )
    return (
        product_stats.unionByName(rank_stats, allowMissingColumns=True)
        .groupBy(*LIST_KEY)
        .agg(size.alias("row_count"), problem.alias("problem"))
        .where(F.isnotnull("problem"))
    )


def repair_report(store: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return repairs for the lists flagged by ``audit_store_integrity``, with ``stored_model`` and ``outcome``.

    A list is ``repaired`` by dropping rows with nulls, deduplicating, re-ranking in stored order and truncating to
    ``k``. A list with a legacy model label is also ``relabelled``. An unrepairable list yields one row with a null
    product and the reason: ``no_key``, ``unknown_model``, ``label_taken`` (by another list) or ``no_usable_row``.
    """
    daily_label = F.coalesce(
        *[
            F.when(F.col("model") == old, new)
            for old, new in _MODEL_LABEL_MAPPING.items()
        ],
        "model"
    )
    lists = store.groupBy(*LIST_KEY).agg(
        F.bool_or(all_not_null(RECOMMENDATIONS_SCHEMA.names)).alias("is_usable")
    )
    outcome = (
        F.when(~all_not_null(LIST_KEY), "no_key")
        .when(~daily_label.isin(*DAILY_MODELS), "unknown_model")
        .when((F.col("model") != daily_label) & (F.col("namesakes") > 1), "label_taken")
        .when(~F.col("is_usable"), "no_usable_row")
        .when(F.col("model") != daily_label, "relabelled")
        .otherwise("repaired")
    )
    list_outcomes = materialize(
        lists.withColumn(
            "namesakes",
            F.count("*").over(partition_window("date", *ADVERTISER_KEY, daily_label)),
        )
        .join(
            audit_store_integrity(store, k).select(F.struct(*LIST_KEY).alias("broken")),
            F.struct(*LIST_KEY) == F.col("broken"),
        )
        .select(*LIST_KEY, outcome.alias("outcome")),
        "broken-lists",
    )
    is_repairable = F.col("outcome").isin("repaired", "relabelled")
    valid_entries = entries(
        join_lookup(store, list_outcomes.where(is_repairable), LIST_KEY, "left_semi")
    )
    reranked = top_k(
        valid_entries.withColumn("standing", -F.col("ranking").cast("long")),
        LIST_KEY,
        "standing",
        k,
    )
    return (
        reranked.join(list_outcomes, list(LIST_KEY))
        .unionByName(list_outcomes.where(~is_repairable), allowMissingColumns=True)
        .withColumns(
            {
                "stored_model": F.col("model"),
                "model": F.coalesce(F.when(is_repairable, daily_label), "model"),
            }
        )
        .select(*RECOMMENDATIONS_SCHEMA.names, "stored_model", "outcome")
    )


def repair_lists(store: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the successfully repaired lists from ``repair_report`` as a batch to upsert."""
    return drop_null_rows(repair_report(store, k).select(RECOMMENDATIONS_SCHEMA.names))


def find_stale_advertisers(advertisers: DataFrame, store: DataFrame) -> DataFrame:
    """Return active advertiser/model pairs with no list on the store's latest date, along with their last list date."""
    expected = (
        advertisers.where(all_not_null(ADVERTISER_KEY))
        .select(*ADVERTISER_KEY, F.explode(F.lit(list(DAILY_MODELS))).alias("model"))
        .distinct()
    )
    last_dates = store.groupBy(*ADVERTISER_MODEL_KEY).agg(
        F.max("date").alias("last_date")
    )
    return (
        expected.join(last_dates, list(ADVERTISER_MODEL_KEY), "left")
        .withColumn("days_behind", F.datediff(latest_date(store).scalar(), "last_date"))
        .where(~F.col("days_behind").eqNullSafe(0))
    )


def find_retired_recommendations(
    store: DataFrame, events: DataFrame, as_of: DateLike, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return current recommendations whose product had no events on ``as_of`` or in the preceding ``days`` days.

    Historical traffic can keep a retired product ranked for weeks. ``last_event`` is the product's latest
    event date up to ``as_of``, with no lookback limit, and is null only if there is no such event.
    """
    last_events = (
        events.where(F.col("date") <= as_of)
        .groupBy(*PRODUCT_KEY)
        .agg(F.max("date").alias("last_event"))
    )
    return (
        entries(filter_latest_date(store))
        .join(last_events, list(PRODUCT_KEY), "left")
        .where(F.isnull("last_event") | (F.datediff(F.lit(as_of), "last_event") > days))
        .select(*RECOMMENDATIONS_SCHEMA.names, "last_event")
    )


def reconcile(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare one date's stored and recomputed lists by product overlap and rank, per advertiser and model."""
    stored_rank, recomputed_rank = (
        F.min(F.when(F.col("dataset") == side, F.col("ranking"))).alias(side)
        for side in ("stored", "fresh")
    )
    return (
        union_datasets(stored=drop_null_rows(stored), fresh=recomputed)
        .groupBy(*ADVERTISER_MODEL_KEY, "product_id")
        .agg(stored_rank, recomputed_rank)
        .groupBy(*ADVERTISER_MODEL_KEY)
        .agg(
            F.count("stored").alias("stored_products"),
            F.count("fresh").alias("fresh_products"),
            F.count_if(all_not_null(["stored", "fresh"])).alias("shared_products"),
            F.count_if(F.col("stored") == F.col("fresh")).alias("same_rank"),
        )
    )


def catalog_coverage(views: DataFrame, ads: DataFrame, store: DataFrame) -> DataFrame:
    """Compute each advertiser's share of logged products ever recommended, and count stored products never logged."""
    is_from_store = F.col("dataset") == "store"
    return (
        union_datasets(views=views, ads=ads, store=store)
        .where(all_not_null(PRODUCT_KEY))
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.bool_or(~is_from_store).alias("logged"),
            F.bool_or(is_from_store).alias("recommended"),
        )
        .groupBy(*ADVERTISER_KEY)
        .agg(
            F.count_if("logged").alias("catalog_products"),
            F.count_if(F.col("logged") & F.col("recommended")).alias(
                "recommended_products"
            ),
            F.count_if(~F.col("logged")).alias("unknown_products"),
        )
        .withColumn(
            "coverage", F.try_divide("recommended_products", "catalog_products")
        )
    )
