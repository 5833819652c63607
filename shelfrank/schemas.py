"""Explicit table schemas and key columns.

Schemas are never inferred, because IDs such as ``001005`` or ``47e210`` must remain strings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

ADVERTISER_KEY = ("advertiser_id",)
PRODUCT_KEY = ("advertiser_id", "product_id")
PRODUCT_DAY_KEY = ("date", "advertiser_id", "product_id")
ADVERTISER_MODEL_KEY = ("advertiser_id", "model")
LIST_KEY = ("date", "advertiser_id", "model")
COUNT_COLUMNS = ("product_views", "impressions", "clicks")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ADVERTISER_IDS_SCHEMA = build_schema(advertiser_id=TEXT)
PRODUCT_VIEWS_SCHEMA = build_schema(advertiser_id=TEXT, product_id=TEXT, date=DATE)
ADS_VIEWS_SCHEMA = build_schema(
    advertiser_id=TEXT, product_id=TEXT, type=TEXT, date=DATE
)
LATE_EVENTS_SCHEMA = build_schema(
    advertiser_id=TEXT, product_id=TEXT, type=TEXT, date=DATE, received_at=TIME
)
CSV_OBJECTS_SCHEMA = build_schema(
    object_key=TEXT, dataset=TEXT, uploaded_at=TIME, body=TEXT
)
RECOMMENDATIONS_SCHEMA = build_schema(
    date=DATE, advertiser_id=TEXT, product_id=TEXT, ranking=INT, model=TEXT
)
BEST_PICKS_SCHEMA = build_schema(advertiser_id=TEXT, product_id=TEXT, model=TEXT)
API_REQUESTS_SCHEMA = build_schema(
    request_id=LONG, requested_at=TIME, endpoint=TEXT, advertiser_id=TEXT, model=TEXT
)

LOG_SCHEMAS = {"product_views": PRODUCT_VIEWS_SCHEMA, "ads_views": ADS_VIEWS_SCHEMA}
RUN_INPUT_SCHEMAS = {"advertiser_ids": ADVERTISER_IDS_SCHEMA, **LOG_SCHEMAS}
TABLE_SCHEMAS = {
    **RUN_INPUT_SCHEMAS,
    "late_events": LATE_EVENTS_SCHEMA,
    "csv_objects": CSV_OBJECTS_SCHEMA,
    "recommendations": RECOMMENDATIONS_SCHEMA,
    "staging_recommendations": RECOMMENDATIONS_SCHEMA,
    "best_picks": BEST_PICKS_SCHEMA,
    "api_requests": API_REQUESTS_SCHEMA,
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name in schema order and cast them to the schema's types, dropping any others."""
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)
