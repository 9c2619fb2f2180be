"""Near-duplicate clustering by weighted Jaccard similarity of word shingles.

1. Documents with identical bags of shingles are collapsed into one *node*.
2. Nodes that share a band of their BagMinHash signatures form an LSH bucket. Each member is verified only against
   the bucket's first member, so the cost is linear in bucket size rather than quadratic.
3. A bucket is resolved if all its members are now connected. The rest may contain missed edges between non-pivot
   members. Their nodes go through an exact similarity join with prefix filtering on the rarest shingles (Xiao et
   al., "Efficient similarity joins for near duplicate detection", 2008), which prunes pairs sharing only boilerplate.

Every edge is verified on the exact overlap of the two bags. Buckets are never truncated or held by a single task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitwatch.llm.bag_minhash import Bags, band_keys
from remitwatch.llm.rows import (
    ROW_KEY,
    distinct_rows,
    filter_kept_rows,
    prefilter_for_join,
    tiebreak_order,
    row_key,
    deterministic_uniform,
    sanitized_text,
)
from remitwatch.llm.texts import (
    Words,
    to_list_array,
    apply_text_kernel,
    to_struct_array,
)
from remitwatch.operators.components import connected_components
from remitwatch.operators.skew import salted_left_join, materialize_for_joins
from remitwatch.storage import Scratch

# Factor by which the number of pivots per bucket grows on each pass of the exact search.
_PIVOT_GROWTH = 16
# Floating-point tolerance, so that pairs exactly at the threshold are not rejected.
_SLACK = 1e-6
_ENDS = ("node", "pivot")


@dataclass(frozen=True)
class NearSettings:
    """Shingling and LSH settings.

    With the defaults, the LSH false negative rate is 1 in 17,000 at similarity 0.8 and 1 in 4 million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 6


def _compute_sketch(settings: NearSettings) -> Column:
    def build_sketches(texts: pa.Array) -> pa.Array:
        bags = Bags.of(*Words.of(texts).shingles(settings.shingle_words))
        keys = band_keys(
            bags.signatures(settings.bands * settings.rows_per_band), settings.bands
        )
        digests = pa.array(
            [
                xxhash.xxh3_128_digest(bag)
                for bag in np.split(bags.items, bags.bounds[1:-1])
            ]
        )
        return to_struct_array(
            digest=digests,
            bands=to_list_array(
                keys.ravel(), np.arange(len(texts) + 1) * settings.bands
            ),
        )

    return apply_text_kernel(
        build_sketches, "digest binary, bands array<bigint>", sanitized_text()
    )


def _bag(settings: NearSettings) -> Column:
    def build_bags(texts: pa.Array) -> pa.Array:
        bags = Bags.of(*Words.of(texts).shingles(settings.shingle_words))
        return to_list_array(bags.occurrences().view(np.int64), bags.bounds)

    return apply_text_kernel(build_bags, "array<bigint>", sanitized_text())


class _ComponentMerger:
    """Track the connected ``component`` of each candidate ``node``, merging components as pairs are verified."""

    def __init__(self, bags: DataFrame, threshold: float, scratch: Scratch) -> None:
        self._bags = bags
        self._threshold = threshold
        self._scratch = scratch
        self.components = bags.select("node", F.col("node").alias("component"))

    def verify(self, pairs: DataFrame) -> None:
        """Merge the components of ``(node, pivot)`` pairs that meet the similarity threshold."""
        pairs, row_count = self._scratch.counted(
            pairs.select("node", "pivot").distinct()
        )
        if not row_count:
            return
        bags = self._bags.select("node", "bag")
        bag_lookups = [
            (
                prefilter_for_join(
                    bags.toDF(endpoint, f"{endpoint}_bag"), pairs, endpoint
                ),
                [endpoint],
            )
            for endpoint in _ENDS
        ]
        overlap = F.size(F.array_intersect("node_bag", "pivot_bag"))
        min_overlap = self._overlap_needed(F.size("node_bag"), F.size("pivot_bag"))
        similar_pairs = salted_left_join(
            pairs, *bag_lookups, row_count=row_count
        ).where(overlap >= min_overlap)
        labelled = similar_pairs.join(self.components, "node").join(
            self.components.toDF("pivot", "other"), "pivot"
        )
        edges, row_count = self._scratch.counted(labelled.select("component", "other"))
        if row_count:
            component_mapping, _ = materialize_for_joins(
                connected_components(edges, row_count, self._scratch), self._scratch
            )
            joined = self.components.join(
                component_mapping.toDF("component", "leader"), "component", "left"
            )
            relabelled = joined.select(
                "node", F.coalesce("leader", "component").alias("component")
            )
            self.components, _ = materialize_for_joins(relabelled, self._scratch)

    def search_exactly(self, nodes: DataFrame) -> None:
        """Connect all similar pairs in ``nodes``, skipping pairs already in the same component.

        Each pass samples pivots from every unresolved bucket, compares them with members of other components and
        then removes them. Buckets for a large group of near-duplicates resolve after the first few pivots.
        """
        pending = self._scratch.keep(self._rarest_shingles(nodes))
        num_pivots = _PIVOT_GROWTH
        while True:
            labelled = pending.join(self.components, "node")
            buckets, has_unresolved = materialize_for_joins(
                self._open_buckets(labelled), self._scratch
            )
            if not has_unresolved:
                return
            can_match = F.col("rest") >= self._overlap_needed(
                F.col("size"), F.col("least_size")
            )
            is_pivot = F.col("leads") & (
                deterministic_uniform("node") * F.col("leaders") < num_pivots
            )
            entries = labelled.join(buckets, "bucket").where(can_match)
            entries = self._scratch.keep(entries.withColumn("is_pivot", is_pivot))
            self.verify(self._meetings(entries))
            pending = entries.where("NOT is_pivot").select(*pending.columns)
            num_pivots = num_pivots * _PIVOT_GROWTH

    def _overlap_needed(self, size: Column, other_size: Column) -> Column:
        return self._threshold / (1 + self._threshold) * (size + other_size) - _SLACK

    def _rarest_shingles(self, nodes: DataFrame) -> DataFrame:
        """Index each node under every shingle (``bucket``) that could be the rarest it shares with a similar node.

        ``rest`` counts the node's shared shingles that are at least as frequent, an upper bound on the overlap.
        In any similar pair, the smaller node always has ``leads`` set for their rarest shared shingle.
        """
        candidates, _ = materialize_for_joins(
            nodes.join(self.components, "node"), self._scratch
        )
        bags = self._bags.join(candidates, "node")
        size = F.col("size")
        shingles = bags.select(
            "node", "component", "size", F.explode("bag").alias("bucket")
        )
        shared_shingles, _ = materialize_for_joins(
            _multi_component_buckets(shingles, F.count("*").alias("holders")),
            self._scratch,
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("holders"), "bucket"
        )
        ranked = shingles.join(shared_shingles, "bucket").withColumn(
            "rest", F.row_number().over(frequency_window)
        )
        can_be_pivot = F.col("rest") >= self._overlap_needed(size, size)
        prefix_shingles = ranked.where(F.col("rest") >= self._threshold * size - _SLACK)
        return prefix_shingles.select(
            "bucket", "node", "size", "rest", can_be_pivot.alias("leads")
        )

    @staticmethod
    def _open_buckets(entries: DataFrame) -> DataFrame:
        """Return the buckets that can still produce a new edge, each with its ``largest`` component."""
        component_stats = entries.groupBy("bucket", "component").agg(
            F.count("*").alias("members"),
            F.count_if("leads").alias("leaders"),
            F.min("size").alias("least_size"),
        )
        largest = F.max(F.struct("members", "component"))["component"].alias("largest")
        aggregates = F.sum("leaders").alias("leaders"), F.min("least_size").alias(
            "least_size"
        )
        return _multi_component_buckets(component_stats, largest, *aggregates).where(
            "leaders > 0"
        )

    def _meetings(self, entries: DataFrame) -> DataFrame:
        """Generate candidate pairs between pivots and members of other components.

        The join key excludes pairs within a bucket's largest component.
        """
        in_largest = F.col("component") == F.col("largest")
        sides = F.when(in_largest, F.lit([False])).otherwise(F.lit([False, True]))
        pivot = F.struct("node", "component", "size", "rest").alias("other")
        pivots = entries.where("is_pivot").select(
            "bucket", F.explode(sides).alias("side"), pivot
        )
        candidate_pairs = entries.withColumn("side", in_largest).join(
            pivots, ["bucket", "side"]
        )
        can_match = F.least("rest", "other.rest") >= self._overlap_needed(
            F.col("size"), F.col("other.size")
        )
        is_cross_component = F.col("component") != F.col("other.component")
        is_canonical_pair = ~F.col("is_pivot") | (F.col("node") < F.col("other.node"))
        return candidate_pairs.where(
            is_cross_component & can_match & is_canonical_pair
        ).select("node", F.col("other.node").alias("pivot"))


def _multi_component_buckets(entries: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the buckets whose entries span more than one component."""
    is_multi_component = (F.min("component") != F.max("component")).alias("divided")
    return (
        entries.groupBy("bucket")
        .agg(is_multi_component, *aggregates)
        .where("divided")
        .drop("divided")
    )


def cluster_near_duplicates(
    docs: DataFrame, settings: NearSettings = NearSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``row_key`` for each input row.

    A cluster is a connected component of similar documents. Its smallest ``doc_id`` becomes the ``class_id`` and
    that row is marked ``kept`` (exactly one copy, if duplicated). Words are split on ASCII whitespace and
    lowercased. A text shorter than one shingle only matches texts with the same words. All texts without words,
    including nulls, form one cluster. Extra columns only affect ``row_key``.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    sketched_docs = docs.select(
        row_key(docs),
        F.monotonically_increasing_id().alias("row"),
        _compute_sketch(settings).alias("of"),
    )
    sketches, row_count = scratch.counted(sketched_docs.select(ROW_KEY, "row", "of.*"))
    first_row = F.min(F.struct(F.col("row").alias("node"), ROW_KEY, "bands")).alias(
        "first"
    )
    nodes = scratch.keep(
        sketches.groupBy("digest").agg(first_row).select("digest", "first.*")
    )

    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    shared_buckets, _ = materialize_for_joins(buckets.where("members > 1"), scratch)
    members = scratch.keep(node_buckets.join(shared_buckets, "bucket"))

    candidates, _ = materialize_for_joins(
        nodes.join(members.select("node").distinct(), "node").select(ROW_KEY, "node"),
        scratch,
    )
    texts = distinct_rows(docs, sketches, "text").join(candidates, ROW_KEY)
    bags = texts.select("node", _bag(settings).alias("bag")).withColumn(
        "size", F.size("bag").cast("bigint")
    )
    merger = _ComponentMerger(scratch.keep(bags), settings.threshold, scratch)
    merger.verify(members.where("node != pivot"))

    non_pivots = members.where("members > 2 AND node != pivot")
    unresolved_buckets, has_unresolved = materialize_for_joins(
        _multi_component_buckets(non_pivots.join(merger.components, "node")), scratch
    )
    if has_unresolved:
        merger.search_exactly(
            non_pivots.join(unresolved_buckets, "bucket").select("node").distinct()
        )

    node_components = nodes.join(merger.components, "node", "left")
    labels = node_components.select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    labelled_rows = scratch.keep(
        salted_left_join(
            sketches.drop("bands"), (labels, ["digest"]), row_count=row_count
        ).drop("digest")
    )
    representative = F.min(F.struct(*tiebreak_order(), "row")).alias("best")
    clusters = labelled_rows.groupBy("component").agg(
        representative, F.count("*").alias("class_size")
    )
    return scratch.keep_only(
        salted_left_join(
            labelled_rows, (clusters, ["component"]), row_count=row_count
        ).select(
            f"{ROW_KEY}.doc_id",
            F.col(f"best.{ROW_KEY}.doc_id").alias("class_id"),
            "class_size",
            (F.col("row") == F.col("best.row")).alias("kept"),
            ROW_KEY,
        )
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearSettings = NearSettings()
) -> DataFrame:
    """Return one representative row per near-duplicate cluster, with all its columns."""
    return filter_kept_rows(docs, cluster_near_duplicates(docs, settings))
