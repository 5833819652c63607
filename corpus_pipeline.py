"""Corpus pipeline: filter by quality, deduplicate documents and passages, redact secrets and pack sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.jaccard import drop_near_duplicates
from shelfrank.llm.quality import filter_by_quality
from shelfrank.llm.queries import MIN_QUALITY, pack_documents, fit_quality_model, read
from shelfrank.llm.repeats import remove_repeats
from shelfrank.llm.secret_scan import redact_secrets
from shelfrank.workspace import materialize, drop_materialized

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null text is scored as empty; without labels, all rows are kept."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return filter_by_quality(
        docs, fit_quality_model(docs, read(spark, sf_dir, "labels")), MIN_QUALITY
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per cluster. Rows with null or blank text are all kept."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower ID, and drop documents emptied as a result."""
    cleaned = remove_repeats(docs.select(DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        cleaned.where((F.col("n_removed") == 0) | (F.col("text") != ""))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Null text and text without secrets are unchanged."""
    return _recompute_n_chars(redact_secrets(docs.select(DOCUMENT_COLUMNS)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return the packed sequence segments. Null or empty text yields only the EOS token."""
    return pack_documents(docs)


# Every stage ignores columns outside DOCUMENT_COLUMNS, accepts text of any length, and returns no rows on empty input.
STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized in the shared checkpoint directory and deleted once the next one is
    written, to avoid storing a copy of the corpus for every stage.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir), name)
        drop_materialized(docs)
        docs = result
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    ).select(DOCUMENT_COLUMNS)
