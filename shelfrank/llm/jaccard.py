"""Document self-join and near-duplicate removal based on the Jaccard similarity of word shingles."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.components import (
    EDGE_SCHEMA,
    LINK_SCHEMA,
    clique_links,
    connected_components,
    summarise_links,
)
from shelfrank.llm.jaccard_tiles import JaccardMatcher
from shelfrank.llm.minhash import VALUES_PER_STEP, BayesianPruner
from shelfrank.llm.tasks import (
    annotate_documents,
    fingerprint,
    map_groups,
    quoted_col,
    sanitized_text_col,
    temp_column_name,
)
from shelfrank.operators.skew import join_lookup
from shelfrank.workspace import materialize, drop_materialized

_TILE = ("group", "low", "high")


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity and sizing parameters for the Jaccard join.

    ``tolerance`` bounds both the posterior probability at which a pair is pruned and the probability that a pair
    exactly at the threshold shares no LSH band. Each candidate group is split into slices of about
    ``slice_documents`` documents and ``slice_bytes`` of text, and a task holds at most two slices.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    tolerance: float = 1e-5
    band_values: int = 5
    slice_documents: int = 1024
    slice_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")

    @property
    def signature_length(self) -> int:
        """Number of MinHash values needed to provide enough bands for ``tolerance``."""
        band_miss_probability = max(
            1 - self.threshold**self.band_values, self.tolerance
        )
        num_hashes = self.band_values * math.ceil(
            math.log(self.tolerance, band_miss_probability)
        )
        return VALUES_PER_STEP * math.ceil(num_hashes / VALUES_PER_STEP)


def jaccard_join(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``class_id`` and ``n_links``, the number of other rows at or above the threshold.

    ``class_id`` is the smallest id in the connected component. Documents with identical shingle sets are
    deduplicated first. Pairs that share a MinHash band become candidates, and their signatures are compared
    incrementally until the posterior rules the pair out. The remaining pairs are verified on their shingle sets.
    Pairs are never shuffled: each task returns only counts and a spanning forest. A group too large for one task
    is split into slices, and members close enough to its centre to be guaranteed to link are counted without
    pairwise comparison.

    Text is lowercased and split on whitespace. A text shorter than a shingle counts as one shingle, and null or
    blank texts have no links. The threshold is inclusive. Duplicate rows link to each other; a row with a null id
    can link, but never supplies the class id. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_classes(docs, settings, id_column, text_column).select(
        F.col("first.id").alias(id_column),
        F.col("leader.id").alias("class_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``jaccard_join`` class, choosing the smallest id and preserving all columns."""
    key_column = temp_column_name()
    classes = _assign_duplicate_classes(docs, settings, id_column, text_column)
    leaders = classes.where(F.col("first.row") == F.col("leader.row")).select(
        F.col("first.row").alias(key_column)
    )
    keyed_docs = docs.withColumn(key_column, _row_key(id_column, text_column))
    return (
        keyed_docs.dropDuplicates([key_column])
        .join(leaders.distinct(), key_column, "left_semi")
        .drop(key_column)
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Hash the id and text into a key that distinguishes rows even when ids are null or duplicated."""
    return fingerprint(quoted_col(id_column), sanitized_text_col(text_column))


def _assign_duplicate_classes(
    docs: DataFrame, settings: JaccardSettings, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's id sort key (``first``), its class representative's sort key (``leader``) and ``n_links``."""
    search = _LinkSearch(settings)
    rows = docs.select(
        quoted_col(id_column).alias("id"),
        _row_key(id_column, text_column).alias("row"),
        sanitized_text_col(text_column).alias("text"),
    )
    signatures = materialize(
        annotate_documents(
            rows, "text", search.comparer.sign, "digest binary, signature binary"
        ).select(
            F.struct(F.col("id").isNull().alias("unnamed"), "id", "row").alias("first"),
            F.octet_length("text").alias("bytes"),
            "digest",
            "signature",
        ),
        "signatures",
    )
    nodes = materialize(
        signatures.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("first", "bytes", "signature")).alias("example"),
        )
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "copies",
            "example.*",
        ),
        "texts",
    )
    summary = summarise_links(nodes, search.links(nodes, rows.drop("id")))
    drop_materialized(nodes, *search.scratch)
    return join_lookup(
        signatures.select("first", "digest"), summary, ["digest"], "left"
    ).select(
        "first",
        F.coalesce("leader", "first").alias("leader"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


class _LinkSearch:
    """Find links between distinct texts, first within LSH buckets and then within groups of connected candidates.

    In both stages, a small group is a single tile. A large group has a *core*, whose members do not need to be
    compared with each other. The core is partitioned into slices with negative ids, and the rest of the group
    into slices numbered from 0.
    """

    def __init__(self, settings: JaccardSettings) -> None:
        pruner = BayesianPruner(
            settings.threshold, settings.tolerance, settings.signature_length
        )
        self.comparer = JaccardMatcher(
            settings.threshold,
            settings.words_per_shingle,
            settings.signature_length,
            pruner,
        )
        self.settings, self.scratch = settings, []

    def links(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return verified links as ``LINK_SCHEMA`` rows. The result depends on the ``scratch`` tables."""
        bucket_members = self._shared_buckets(nodes)
        groups = connected_components(
            self._save(self._candidate_edges(bucket_members, nodes), "candidates")
        )
        members = nodes.join(
            groups.withColumnRenamed("root", "group"), "node"
        ).withColumn("row", F.col("first.row"))
        with_texts = members.join(texts.dropDuplicates(["row"]), "row")
        members = self._save(
            with_texts.select("group", "node", "copies", "bytes", "signature", "text"),
            "groups",
        )
        slice_counts = members.groupBy("group").agg(
            self._slices_needed().alias("slices")
        )
        large_groups = self._save(
            slice_counts.where(F.col("slices") > 1), "large-groups"
        )
        if large_groups.isEmpty():
            return map_groups(
                _assign_single_tile(members), _TILE, self.comparer.verify, LINK_SCHEMA
            )

        sliced = self._deal(
            self._around_centres(join_lookup(members, large_groups, ["group"]))
        )
        tiles = _tiles(
            sliced.join(_find_candidate_slices(sliced, bucket_members), "node")
        )
        small_groups = _assign_single_tile(
            join_lookup(members, large_groups, ["group"], "left_anti")
        )
        core_links = clique_links(sliced.where(F.col("slice") < 0), ["group"])
        return map_groups(
            tiles.unionByName(small_groups), _TILE, self.comparer.verify, LINK_SCHEMA
        ).union(core_links)

    def _shared_buckets(self, nodes: DataFrame) -> DataFrame:
        """Return ``node, bucket, size, leader`` for each signature band shared with at least one other node."""
        band_width = self.settings.band_values
        band_hashes = [
            F.xxhash64(
                F.lit(band), F.substring("signature", band * band_width + 1, band_width)
            )
            for band in range(self.settings.signature_length // band_width)
        ]
        bucket_members = nodes.select(
            "node", F.explode(F.array(*band_hashes)).alias("bucket")
        )
        buckets = bucket_members.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("node").alias("leader")
        )
        shared_buckets = self._save(buckets.where(F.col("size") > 1), "buckets")
        return self._save(
            join_lookup(
                bucket_members, shared_buckets, ["bucket"], rows_per_key="size"
            ),
            "seats",
        )

    def _candidate_edges(
        self, bucket_members: DataFrame, nodes: DataFrame
    ) -> DataFrame:
        """Return edges connecting every pair that shares a bucket and survives pruning.

        The core of a large bucket consists of the members similar to its leader, which are connected through it.
        """
        signatures = nodes.select("node", "signature")
        is_large = F.col("size") > self.settings.slice_documents
        members = bucket_members.withColumnRenamed("bucket", "group").join(
            signatures, "node"
        )
        tiles = _assign_single_tile(
            members.where(~is_large).select("group", "node", "signature")
        )
        if bucket_members.where(is_large).isEmpty():
            return map_groups(tiles, _TILE, self.comparer.connect, EDGE_SCHEMA)

        large_buckets = self._save(members.where(is_large), "large-buckets")
        leaders = large_buckets.where(F.col("node") == F.col("leader")).select(
            "group", F.col("signature").alias("model")
        )
        matches = F.filter(
            F.sequence(F.lit(1), F.length("model")),
            lambda pos: F.substring("signature", pos, 1)
            == F.substring("model", pos, 1),
        )
        slicing_cols = {
            "core": F.size(matches) >= self.comparer.pruner.least_matches[-1],
            "bytes": F.length("signature"),
        }
        sliced = self._deal(
            join_lookup(large_buckets, leaders, ["group"])
            .withColumns(slicing_cols)
            .drop("model")
        )
        tiles = tiles.unionByName(
            _tiles(_with_all_slices(sliced, ["group"])).select(tiles.columns)
        )
        core_edges = (
            sliced.where(F.col("slice") < 0).select("node", "leader").distinct()
        )
        return map_groups(tiles, _TILE, self.comparer.connect, EDGE_SCHEMA).union(
            core_edges
        )

    def _around_centres(self, members: DataFrame) -> DataFrame:
        """Flag the members near each group's centre as ``core``.

        Results are exact for any centre, so it is computed only from the slice containing the group's root.
        """
        matcher = self.comparer
        sample = members.where(
            F.pmod(F.xxhash64("node"), "slices")
            == F.pmod(F.xxhash64("group"), "slices")
        )
        centres = sample.groupBy("group").applyInArrow(
            lambda rows: matcher.centre(rows), "group long, centre binary"
        )
        is_central = F.arrow_udf(
            lambda texts, centres: matcher.is_central(texts, centres), "boolean"
        )
        with_centres = join_lookup(members, self._save(centres, "centres"), ["group"])
        return with_centres.withColumn("core", is_central("text", "centre")).drop(
            "centre", "slices"
        )

    def _deal(self, members: DataFrame) -> DataFrame:
        """Replace each member's ``core`` flag with a hash-based ``slice`` id, which is negative for core members."""
        members = self._save(members, "cores")
        slice_counts = self._save(
            members.groupBy("group", "core").agg(self._slices_needed().alias("slices")),
            "slices",
        )
        slice_id = F.pmod(F.xxhash64("node"), F.col("slices"))
        joined = join_lookup(members, slice_counts, ["group", "core"])
        return joined.withColumn(
            "slice", F.when(F.col("core"), -1 - slice_id).otherwise(slice_id)
        ).drop("core", "slices")

    def _slices_needed(self) -> Column:
        by_count = F.count("*") / self.settings.slice_documents
        by_size = F.sum("bytes") / self.settings.slice_bytes
        return F.least(F.ceil(F.greatest(by_count, by_size)), F.count("*"))

    def _save(self, rows: DataFrame, name: str) -> DataFrame:
        self.scratch.append(materialize(rows, name))
        return self.scratch[-1]


def _with_all_slices(members: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``others``: the slice ids that share the member's keys, excluding core slices for core members."""
    slices = members.groupBy(*keys).agg(F.collect_set("slice").alias("found"))
    non_core = F.filter("found", lambda slice_id: slice_id >= 0)
    lookup = slices.select(
        *keys,
        F.stack(F.lit(2), F.lit(True), non_core, F.lit(False), "found").alias(
            "core", "others"
        )
    )
    return join_lookup(
        members.withColumn("core", F.col("slice") < 0), lookup, [*keys, "core"]
    ).drop("core")


def _find_candidate_slices(members: DataFrame, bucket_members: DataFrame) -> DataFrame:
    """Return each node's ``others``: the slices containing a node it shares a bucket with.

    This keeps the cost of a long chain of near-duplicates proportional to its number of links.
    """
    bucket_slices = bucket_members.select("node", "bucket").join(
        members.select("node", "group", "slice"), "node"
    )
    candidates = _with_all_slices(bucket_slices, ["bucket", "group"])
    return candidates.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("others"))).alias("others")
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile that pairs its ``slice`` with one of its ``others``."""
    tile_keys = {
        "low": F.least("slice", "others"),
        "high": F.greatest("slice", "others"),
    }
    return (
        members.withColumn("others", F.explode("others"))
        .withColumns(tile_keys)
        .drop("others")
    )


def _assign_single_tile(members: DataFrame) -> DataFrame:
    return members.withColumns(dict.fromkeys(["slice", "low", "high"], F.lit(0)))
