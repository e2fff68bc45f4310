"""Cluster similar sets from locality-sensitive hashing (LSH) buckets, using only DataFrame operations.

Bucket members already in the same connected component need no comparison. Each member is therefore first compared
with its bucket's leader, which resolves large near-duplicate clusters in linear time. Only members still in different
components are then compared pairwise. Bucket sizes are not capped, and no match within a bucket is lost.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.frames import store, store_with_metrics
from firmlake.llm.union_find import find_roots, with_roots
from firmlake.operators.joins import lookup_join, skew_join

# Larger buckets use prefix filtering. This only selects a plan; both plans find all matches within a bucket.
SMALL_BUCKET = 16

# Limit on direct comparisons per member with a selective sketch. Each costs a few bit counts, not a set comparison.
OUTLINED_PARTNERS = 512


@dataclass(frozen=True)
class SketchFilter:
    """A prefilter that uses compact set sketches to reject most dissimilar pairs, with no false negatives.

    ``draw`` maps a DataFrame of ``node`` and ``content`` to ``node``, ``outline`` (the sketch) and ``sharp``, which is
    false if the sketch is not selective. ``compatible`` is the predicate on ``a_outline`` and ``b_outline``.
    """

    draw: Callable[[DataFrame], DataFrame]
    compatible: Column


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two nodes match if the Jaccard similarity of their sets is at least ``threshold``.

    ``elements`` maps a node's content to an array of numeric set elements, duplicates allowed. ``screen`` may prune
    candidate pairs (``a``, ``b``) before their contents are joined. The ``outline`` sketch filter applies only to
    pairs left unresolved by the leader pass, where a node often appears in many pairs.
    """

    threshold: float
    elements: Callable[[Column], Column] = lambda content: content
    screen: Callable[[DataFrame], DataFrame] = lambda pairs: pairs
    outline: SketchFilter | None = None

    def reached(self, overlap: Column, union_size: Column) -> Column:
        """Check whether ``overlap / union_size`` meets the threshold, using integer arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        return overlap.cast("long") * denominator >= union_size.cast("long") * numerator


def find_shared_buckets(node_buckets: DataFrame) -> DataFrame:
    """Filter a materialized DataFrame of ``node`` and ``bucket`` to the buckets with more than one member.

    Adds the bucket's ``size`` and the node's ``company``, the total size of its shared buckets. That total is
    highest for the text that the others are variants of.
    """
    sizes = store(
        node_buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    members = lookup_join(node_buckets, sizes, "bucket", "inner")
    return store(
        members.withColumn("company", F.sum("size").over(Window.partitionBy("node")))
    )


def cluster_bucket_members(
    members: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is directly or transitively connected to a smaller node id.

    ``members`` comes from :func:`find_shared_buckets`; ``contents`` holds each ``node``'s materialized ``content``.
    """
    # Break ties deterministically across buckets and task retries, so that all members get the same leader.
    leaders = members.groupBy("bucket").agg(
        F.max_by("node", F.struct("company", "node")).alias("leader")
    )
    followers = store(
        skew_join(members, leaders, "bucket").where("node <> leader").drop("company")
    )
    edges, _ = _verify_candidate_pairs(
        followers.selectExpr("node AS a", "leader AS b").distinct(),
        contents,
        similarity,
    )
    roots = find_roots(edges)

    labelled = with_roots(followers.where("size > 2").drop("leader"), roots)
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(F.expr("min(root) <> max(root) AS divided"))
        .where("divided")
    )
    unresolved, n_unresolved, n_in_large_buckets = store_with_metrics(
        skew_join(labelled, mixed_buckets, "bucket", "left_semi"),
        "count(*)",
        f"count_if(size > {SMALL_BUCKET})",
    )
    if not n_unresolved:
        return roots
    if similarity.outline:
        pairs = _find_candidates_by_sketch(unresolved, contents, similarity)
    else:
        pairs = _cross_group_pairs(unresolved.where(F.col("size") <= SMALL_BUCKET))
        if n_in_large_buckets:
            hot_nodes = store(
                unresolved.where(F.col("size") > SMALL_BUCKET)
                .select("node", "root")
                .distinct()
            )
            pairs = pairs.union(
                _pairs_by_rare_elements(
                    lookup_join(contents, hot_nodes, "node", "inner"), similarity
                )
            )
    edges, n_edges = _verify_candidate_pairs(_each_once(pairs), contents, similarity)
    return find_roots(edges.union(roots)) if n_edges else roots


def join_pair_attributes(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a column of ``nodes`` onto both sides of each pair, as ``a_<column>`` and ``b_<column>``."""
    for side in "ab":
        pairs = skew_join(
            pairs,
            nodes.selectExpr(f"node AS {side}", f"{column} AS {side}_{column}"),
            side,
        )
    return pairs


def _verify_candidate_pairs(
    pairs: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return the pairs whose exact Jaccard similarity meets the threshold, and their count."""
    joined = join_pair_attributes(similarity.screen(pairs), contents, "content")
    sets = joined.withColumns(
        {f"{side}_set": similarity.elements(F.col(f"{side}_content")) for side in "ab"}
    )
    # The union size gives a tight upper bound on the overlap, so few pairs need the intersection computed.
    union_size, overlap = (
        F.size(set_op("a_set", "b_set"))
        for set_op in (F.array_union, F.array_intersect)
    )
    is_match = similarity.reached(
        F.size("a_set") + F.size("b_set") - union_size, union_size
    ) & similarity.reached(overlap, union_size)
    # Filter after the write, or Spark pushes the predicate into the join condition and builds each set twice.
    results, n_matches = store_with_metrics(
        sets.select("a", "b", is_match.alias("linked")), "count_if(linked)"
    )
    return results.where("linked").select("a", "b"), n_matches


def _each_once(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _cross_group_pairs(members: DataFrame) -> DataFrame:
    left, right = (
        members.selectExpr("bucket", f"node AS {side}", f"root AS {side}_root")
        for side in "ab"
    )
    return left.join(right, "bucket").where("a_root < b_root").select("a", "b")


def _find_candidates_by_sketch(
    unresolved: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-component candidate pairs that pass the sketch filter.

    Sketches are compared within the bucket join, so rejected pairs are never shuffled. The cost depends on a bucket's
    fan-out (``partners``), the average number of cross-component comparisons per member, which is low even for a huge
    near-duplicate cluster with a few outliers. Pairs of two hot (high fan-out) nodes use prefix filtering instead.
    """
    sketch_filter = similarity.outline
    fanout = F.col("partners")
    component_sizes = unresolved.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest"),
        F.expr("sum(count) - sum(count * count) / sum(count) AS partners"),
    )
    members = lookup_join(unresolved, store(bucket_stats), "bucket", "inner")
    nodes = store(members.groupBy("node", "root").agg(F.max(fanout).alias("partners")))
    sketches = store(
        sketch_filter.draw(lookup_join(contents, nodes, "node", "left_semi"))
    )
    is_hot = fanout > F.when(F.col("sharp"), OUTLINED_PARTNERS).otherwise(SMALL_BUCKET)

    low_fanout = members.where(fanout <= OUTLINED_PARTNERS)
    low_fanout = low_fanout.withColumn(
        "buckets", F.collect_list("bucket").over(Window.partitionBy("node"))
    )
    sketched = skew_join(low_fanout, sketches, "node").withColumn("crowded", is_hot)
    # Exclude each bucket's largest component from the left side; its members are still paired from the right.
    attribute_cols = "root", "outline", "crowded", "buckets"
    left, right = (
        df.selectExpr(
            "bucket",
            f"node AS {side}",
            *(f"{col} AS {side}_{col}" for col in attribute_cols),
            *extra_cols,
        )
        for df, side, *extra_cols in (
            (sketched.where("root <> largest"), "a", "largest"),
            (sketched, "b"),
        )
    )
    joined = skew_join(left, right, "bucket").where(
        "a_root < b_root OR b_root = largest"
    )
    # Emit each pair only from its lowest shared bucket to avoid duplicates.
    is_first_bucket = F.expr(
        "bucket = array_min(array_intersect(a_buckets, b_buckets))"
    )
    pairs = (
        joined.where("NOT (a_crowded AND b_crowded)")
        .where(sketch_filter.compatible & is_first_bucket)
        .select("a", "b")
    )

    hot_nodes, n_hot = store_with_metrics(
        nodes.join(sketches, "node").where(is_hot).select("node", "root"), "count(*)"
    )
    if not n_hot:
        return pairs
    prefix_pairs = _each_once(
        _pairs_by_rare_elements(
            lookup_join(contents, hot_nodes, "node", "inner"), similarity
        )
    )
    return pairs.union(
        join_pair_attributes(prefix_pairs, sketches, "outline")
        .where(sketch_filter.compatible)
        .select("a", "b")
    )


def _pairs_by_rare_elements(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return all cross-component candidate pairs that pass prefix and positional filtering.

    With elements sorted rarest first, the overlap of two sets is bounded by the shorter suffix starting at their first
    shared element (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Texts that share
    only boilerplate have their unique elements first, so they are never paired.
    """
    # Repartitioning whole contents by node is far cheaper than materializing and shuffling one row per element.
    elements = F.array_distinct(similarity.elements(F.col("content"))).alias("elements")
    sets = nodes.repartition("node").select("node", "root", elements)
    # No set is empty, but a plain explode would make Spark recompute each set to check for that.
    exploded = sets.selectExpr(
        "node", "root", "size(elements) AS size", "explode_outer(elements) AS element"
    )
    shared_elements = store(exploded.groupBy("element").count().where("count > 1"))
    # Elements unique to one node would sort first and never match, so drop them and count suffix lengths from the end.
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "element")
    ranked = lookup_join(exploded, shared_elements, "element", "inner").select(
        *exploded.columns,
        F.row_number().over(frequency_window).alias("rest"),
        F.lead("element").over(frequency_window).alias("rarer"),
    )
    prefixes = store(ranked.where(similarity.reached(F.col("rest"), F.col("size"))))

    # Exclude each element's largest component from the left side; its members are still paired from the right.
    component_sizes = prefixes.groupBy("element", "root").count()
    largest_roots = component_sizes.groupBy("element").agg(
        F.max_by("root", F.struct("count", "root")).alias("largest")
    )
    probes = skew_join(prefixes, largest_roots, "element").where("root <> largest")
    attribute_cols = "root", "size", "rest", "rarer"
    left, right = (
        df.selectExpr(
            "element",
            f"node AS {side}",
            *(f"{col} AS {side}_{col}" for col in attribute_cols),
            *extra_cols,
        )
        for df, side, *extra_cols in ((probes, "a", "largest"), (prefixes, "b"))
    )
    max_overlap = F.least("a_rest", "b_rest")
    return (
        skew_join(left, right, "element")
        .where("a_root < b_root OR b_root = largest")
        # Skip pairs that were already considered on the preceding (rarer) element.
        .where("(a_rarer = b_rarer) IS NOT TRUE")
        .where(
            similarity.reached(
                max_overlap, F.col("a_size") + F.col("b_size") - max_overlap
            )
        )
        .select("a", "b")
    )
