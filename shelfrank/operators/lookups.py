"""Lookup service responses, computed for a single request or in batch for an access log.

Request values are only used as literals or join keys, so they are never interpreted as SQL or patterns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import (
    DAILY_MODELS,
    HTTP_OK,
    HISTORY_DAYS,
    LIST_LENGTH,
    HTTP_NOT_FOUND,
    PUBLISH_HOUR,
)
from shelfrank.errors import NotFound
from shelfrank.functions.dates import format_iso_date
from shelfrank.functions.nulls import all_not_null
from shelfrank.functions.text import to_json_record
from shelfrank.operators.events import filter_active_lists
from shelfrank.operators.lists import (
    drop_null_rows,
    collect_distinct_dates,
    latest_date_before,
    latest_date,
    filter_latest_date,
    filter_recent_dates,
)
from shelfrank.operators.skew import ROWS_PER_BUCKET, join_lookup
from shelfrank.schemas import ADVERTISER_KEY, ADVERTISER_MODEL_KEY, LIST_KEY
from shelfrank.workspace import materialize

RECOMMENDATIONS_ENDPOINT = "recommendations"
HISTORY_ENDPOINT = "history"


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return ``df``, or raise ``NotFound`` if it is empty."""
    if df.isEmpty():
        raise NotFound(message)
    return df


def get_current_list(store: DataFrame, advertiser_id: str, model: str) -> DataFrame:
    """Return an advertiser's list for the latest date in rank order, or raise ``NotFound`` even if older ones exist."""
    list_df = filter_latest_date(store).where(
        (F.col("advertiser_id") == advertiser_id) & (F.col("model") == model)
    )
    message = f"no current {model!r} list for {advertiser_id!r}; the models are {', '.join(DAILY_MODELS)}"
    return (
        require_rows(list_df, message)
        .select("product_id", "ranking")
        .orderBy(*_ranking_order())
    )


def history(
    store: DataFrame, advertiser_id: str, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return an advertiser's recent rows for all models, oldest first. Raise ``NotFound`` if there are none."""
    history_df = (
        get_histories(store, days)
        .where(F.col("advertiser_id") == advertiser_id)
        .drop("advertiser_id")
    )
    return require_rows(history_df, f"no recent list for {advertiser_id!r}").orderBy(
        "date", *_ranking_order()
    )


def get_histories(store: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Return every advertiser's history with ISO date strings. The model is omitted, so duplicates can occur."""
    iso_date = format_iso_date("date").alias("date")
    return filter_recent_dates(store, days).select(
        "advertiser_id", iso_date, "product_id", "ranking"
    )


def answer_recommendations(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return the current list, or a single not-found row, for each logged recommendation request.

    Each request fans out to a full list, so requests use more partitions than their input size would suggest.
    """
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lookups_df = _distinct_requests(
        requests, RECOMMENDATIONS_ENDPOINT, "request_id", *ADVERTISER_MODEL_KEY
    ).repartition(num_partitions, "request_id")
    responses_df = join_lookup(
        lookups_df,
        filter_latest_date(store),
        ADVERTISER_MODEL_KEY,
        "left",
        ROWS_PER_BUCKET // LIST_LENGTH,
    )
    return responses_df.select(
        "request_id", _status_code(F.isnotnull("date")), "product_id", "ranking"
    )


def answer_histories(
    requests: DataFrame, store: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return the history, or a single not-found row, for each requested advertiser.

    An outer join from the requests could not split a hot advertiser's rows across tasks, so matched and
    unmatched advertisers are computed separately.
    """
    lookups_df = _distinct_requests(requests, HISTORY_ENDPOINT, *ADVERTISER_KEY).where(
        all_not_null(ADVERTISER_KEY)
    )
    history_df = get_histories(store, days)
    matched_df = join_lookup(history_df, lookups_df, ADVERTISER_KEY, "left_semi")
    unmatched_df = lookups_df.join(
        history_df.select(*ADVERTISER_KEY).distinct(), list(ADVERTISER_KEY), "left_anti"
    )
    responses_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    return responses_df.select(
        "advertiser_id",
        _status_code(F.isnotnull("date")),
        "date",
        "product_id",
        "ranking",
    )


def get_lists_with_fallback(
    store: DataFrame, advertisers: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return each active advertiser's most recent list per daily model, with its staleness as ``days_behind``.

    Falling back to an older list lets the service respond for advertisers that the latest run skipped.
    Lists more than ``days`` days behind the latest date are excluded.
    """
    recent_df = drop_null_rows(filter_recent_dates(store, days)).where(
        F.col("model").isin(*DAILY_MODELS)
    )
    max_dates_df = filter_active_lists(
        recent_df.groupBy(*ADVERTISER_MODEL_KEY).agg(F.max("date").alias("date")),
        advertisers,
    )
    max_dates_df = max_dates_df.withColumn(
        "days_behind", F.datediff(latest_date(store).scalar(), "date")
    )
    return join_lookup(
        recent_df, materialize(max_dates_df, "newest-lists"), LIST_KEY
    ).select(*store.columns, "days_behind")


def answerable(store: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Return every ``endpoint``, ``advertiser_id`` and ``model`` that can be served. History uses model ''."""
    current_df = filter_latest_date(store).select(
        F.lit(RECOMMENDATIONS_ENDPOINT).alias("endpoint"), *ADVERTISER_MODEL_KEY
    )
    history_df = filter_recent_dates(store, days).select(
        F.lit(HISTORY_ENDPOINT), "advertiser_id", F.lit("")
    )
    return current_df.union(history_df).distinct()


def count_hourly_failures(
    requests: DataFrame, answerable_lookups: DataFrame
) -> DataFrame:
    """Count total ``requests`` and ``not_found`` responses per clock hour and endpoint."""
    # Avoid date_trunc: it uses the session time zone and would shift hours that fall in a daylight saving gap.
    requested_at = F.col("requested_at")
    hour_start = requested_at.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(requested_at)
    )
    model = F.when(F.col("endpoint") == HISTORY_ENDPOINT, "").otherwise(F.col("model"))
    lookups_df = requests.select(
        hour_start.alias("hour_start"),
        "endpoint",
        "advertiser_id",
        model.alias("model"),
    )
    answerable_df = answerable_lookups.withColumn("found", F.lit(True))
    is_not_found = F.col("endpoint").isin(
        RECOMMENDATIONS_ENDPOINT, HISTORY_ENDPOINT
    ) & F.isnull("found")
    return (
        join_lookup(
            lookups_df, answerable_df, ["endpoint", *ADVERTISER_MODEL_KEY], "left"
        )
        .groupBy("hour_start", "endpoint")
        .agg(
            F.count("*").alias("requests"), F.count_if(is_not_found).alias("not_found")
        )
    )


def replay(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Reconstruct the response to each past recommendation request from the dates published at request time.

    ``own_date`` is the date of the most recent list then available for the requested advertiser and model. If it
    is set on a failed request, a fallback would have succeeded. Each request joins to a single row with a map
    of list sizes by date, which reduces the as-of join to an equi-join.
    """
    list_sizes_df = materialize(
        store.where(all_not_null(LIST_KEY))
        .groupBy(*LIST_KEY)
        .count()
        .groupBy(*ADVERTISER_MODEL_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("date", "count"))).alias(
                "rows_by_date"
            )
        ),
        "list-sizes",
    )
    service_date = (
        F.col("requested_at") - F.make_dt_interval(hours=F.lit(PUBLISH_HOUR))
    ).cast("date")
    lookups_df = _distinct_requests(
        requests,
        RECOMMENDATIONS_ENDPOINT,
        "request_id",
        "requested_at",
        *ADVERTISER_MODEL_KEY,
    )
    return (
        join_lookup(lookups_df, list_sizes_df, ADVERTISER_MODEL_KEY, "left")
        .withColumn("published", collect_distinct_dates(store).scalar())
        .withColumn("served_date", latest_date_before("published", service_date))
        .withColumn(
            "served_rows",
            F.zeroifnull(F.try_element_at("rows_by_date", F.col("served_date"))),
        )
        .select(
            "request_id",
            "served_date",
            "served_rows",
            _status_code(F.col("served_rows") > 0),
            latest_date_before(F.map_keys("rows_by_date"), service_date).alias(
                "own_date"
            ),
        )
    )


def build_response_documents(store: DataFrame) -> DataFrame:
    """Build the JSON ``body`` for every current list, ordered by ranking and product with nulls last.

    Duplicate rows are collapsed to counts before the shuffle and only expanded in the final JSON.
    """
    sort_keys = [F.isnull("ranking"), "ranking", F.isnull("product_id"), "product_id"]
    item_struct = F.struct(
        *sort_keys, to_json_record("product_id", "ranking").alias("json"), "copies"
    )
    json_objects = F.flatten(
        F.transform("items", lambda item: F.array_repeat(item["json"], item["copies"]))
    )
    return (
        filter_latest_date(store)
        .where(all_not_null(LIST_KEY))
        .groupBy(*LIST_KEY, "product_id", "ranking")
        .agg(F.count("*").cast("int").alias("copies"))
        .groupBy(*LIST_KEY)
        .agg(
            F.sum("copies").alias("entries"),
            F.sort_array(F.collect_list(item_struct)).alias("items"),
        )
        .select(
            *ADVERTISER_MODEL_KEY,
            format_iso_date("date").alias("date"),
            "entries",
            F.concat(F.lit("["), F.array_join(json_objects, ","), F.lit("]")).alias(
                "body"
            ),
        )
    )


def _distinct_requests(requests: DataFrame, endpoint: str, *columns: str) -> DataFrame:
    return requests.where(F.col("endpoint") == endpoint).select(*columns).distinct()


def _status_code(is_found: Column) -> Column:
    return F.when(is_found, HTTP_OK).otherwise(HTTP_NOT_FOUND).alias("status")


def _ranking_order() -> list[Column]:
    return [F.asc_nulls_last("ranking"), F.asc_nulls_last("product_id")]
