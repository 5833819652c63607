"""Queries that run each corpus operator with production settings, given a Spark session and a data directory.

To keep results compact, queries return counts and digests instead of texts and token lists. Vocabulary files are
looked up in ``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm import chunked_bpe, impact_search
from shelfrank.llm.attention import GatedAttention
from shelfrank.llm.embedding_dedup import link_near_duplicates
from shelfrank.llm.jaccard import jaccard_join
from shelfrank.llm.language import identify_languages, train_language_model
from shelfrank.llm.packing import pack_sequences
from shelfrank.llm.quality import score_quality, train_quality_model
from shelfrank.llm.repeats import remove_repeats
from shelfrank.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from shelfrank.llm.token_counts import count_tokens

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CONTEXT_LIMIT = 4096
MIN_QUALITY = 0.3


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a quarter of the documents from training."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, 4))
    predictions = identify_languages(
        docs, train_language_model(docs.where(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        _format_spans(F.col("spans"), "lang").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    return pack_documents(read(spark, data_dir, "documents")).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts = count_tokens(read(spark, data_dir, "documents"), PIECE_TOKENIZER)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches by inner product for each embedding whose id is a multiple of 20."""
    vectors = impact_search.quantise(read(spark, data_dir, "embeddings"))
    return impact_search.search(
        impact_search.build_index(vectors),
        vectors.where(F.col("vec_id") % 20 == 0),
        k=20,
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the one to keep from each cluster."""
    return link_near_duplicates(read(spark, data_dir, "embeddings"))


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = chunked_bpe.encode(
        read(spark, data_dir, "documents"), BYTE_TOKENIZER, with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's secrets: counts and a digest of the pattern matches, and the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(_format_spans(filter_by_kind(*SECRET_PATTERNS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), "kind").alias("spans"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document duplicate earlier documents, with a digest of the remaining bytes."""
    return remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read(spark, data_dir, "documents")
    return score_quality(
        docs, fit_quality_model(docs, read(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


QUERIES = (
    document_languages,
    packed_pieces,
    token_counts,
    top_inner_products,
    embedding_components,
    encoding_digests,
    secret_findings,
    repeated_bytes,
    near_duplicate_classes,
    quality_scores,
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table at ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> GatedAttention:
    """Train the quality classifier, holding out a fifth of the labels for evaluation."""
    return train_quality_model(docs, labels.where(~_in_fold(0, 5)))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each chunk with its token ids and their checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    chunks = pack_sequences(docs, WORD_TOKENIZER, END_OF_DOCUMENT)
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _format_spans(spans: Column, label_field: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
        ",",
    )
