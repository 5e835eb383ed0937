"""Find connected components of similar sets within LSH buckets without enumerating all pairs.

A single bucket may hold a third of the corpus. Members are first compared with the bucket leader, which
connects a cluster of near-duplicates in linear time. Buckets that still contain multiple components are then
resolved exactly: each member outside the largest component is compared with all others, in bounded-size tiles
that emit only spanning edges. Bucket sizes are not capped, so the result matches an all-pairs comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    max_by,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from sheetlake.llm.arrays import indexes
from sheetlake.llm.tasks import ship_library
from sheetlake.operators.components import connected_components
from sheetlake.operators.relational import lookup_join
from sheetlake.sources.scratch import ScratchSpace


def find_similarity_components(
    members: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    block_shingles: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return (`node`, `component`) for each node connected to a smaller one. The component id is its minimum node.

    `members` has columns (`bucket`, `node`, `leader`), where the leader is one of the bucket's nodes.
    `shingle_sets` has columns (`node`, `n_shingles`, `shingles`). Two nodes share an edge if their Jaccard
    similarity is at least `percent`.
    """
    leader_components = connected_components(
        _links_to_leaders(members, shingle_sets, percent), scratch
    )
    components = leader_components.toDF("node", "component")
    unresolved = scratch.keep(
        _unresolved_bucket_members(members, components).join(
            shingle_sets.drop("shingles"), "node"
        )
    )
    if unresolved.isEmpty():
        return components
    candidates = scratch.keep(
        _prune_unmatchable_sets(unresolved, shingle_sets, percent, block_shingles)
    )
    tiles = (
        _tiles(candidates, block_shingles)
        .join(shingle_sets, "node")
        .withColumn("tile", explode("tiles"))
        .drop("tiles")
    )
    ship_library(members.sparkSession)
    edges = tiles.groupBy("anchor", "tile").applyInArrow(
        lambda tile: _spanning_links(tile, percent), "high long, low long"
    )
    return connected_components(leader_components.unionByName(edges), scratch).toDF(
        "node", "component"
    )


def _links_to_leaders(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return an edge for each member that is similar to its bucket leader.

    Pairs whose sizes differ too much to be similar are filtered out before the shingles are joined. The
    leader's shingles are joined last, so they are never shuffled once per member and Spark's skew join
    handling, which splits hot keys by byte size, sees the true size of a large group.
    """
    pairs = members.filter("node != leader").select("node", "leader").distinct()
    for side in ("node", "leader"):
        pairs = pairs.join(
            shingle_sets.selectExpr(f"node AS {side}", f"n_shingles AS {side}_size"),
            side,
        )
    pairs = pairs.filter(
        100 * least("node_size", "leader_size")
        >= percent * greatest("node_size", "leader_size")
    )
    for side in ("node", "leader"):
        pairs = pairs.join(
            shingle_sets.selectExpr(f"node AS {side}", f"shingles AS {side}_set"), side
        )
    intersection_size = size(array_intersect("node_set", "leader_set")).cast("bigint")
    edges = pairs.filter(
        _is_similar(intersection_size, col("node_size") + col("leader_size"), percent)
    )
    return edges.select(
        greatest("node", "leader").alias("high"), least("node", "leader").alias("low")
    )


def _is_similar(
    intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    """Check whether the Jaccard similarity is at least `percent`, using integer arithmetic."""
    return (100 + percent) * intersection_size >= percent * size_sum


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that still contain multiple components.

    Leaders are excluded because they have already been compared with every member. Buckets with the same
    largest component (`anchor`) are merged, so sets that share many bands are compared only once. Members
    outside that component are flagged with `is_probe`.
    """
    labelled = members.filter("node != leader").join(components, "node", "left")
    labelled = labelled.select(
        "bucket", "node", coalesce("component", "node").alias("component")
    )
    largest_component = max_by("component", struct("count", -col("component")))
    unresolved_buckets = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component.alias("anchor"), count("*").alias("n_components"))
        .filter("n_components > 1")
    )
    unresolved_members = lookup_join(labelled, unresolved_buckets, ["bucket"], "inner")
    return unresolved_members.selectExpr(
        "anchor", "node", "component", "component != anchor AS is_probe"
    ).distinct()


def _block_counts(candidates: DataFrame, block_shingles: int) -> DataFrame:
    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("n_shingles")).otherwise(0)) / block_shingles
        ).cast("int")

    return candidates.groupBy("anchor").agg(
        count_blocks(col("is_probe")).alias("probe_blocks"),
        greatest(count_blocks(~col("is_probe")), lit(1)).alias("other_blocks"),
    )


def _prune_unmatchable_sets(
    candidates: DataFrame, shingle_sets: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Drop sets that have too many shingles unique within their anchor group to match any other set in it.

    Only groups whose probes span multiple blocks are pruned. This removes, in linear time, the many false
    candidates produced by shared boilerplate.
    """
    large_anchors = (
        _block_counts(candidates, block_shingles)
        .filter("probe_blocks > 1")
        .select("anchor")
    )
    large_group_sets = (
        lookup_join(candidates, large_anchors, ["anchor"], "inner")
        .select("anchor", "node")
        .join(shingle_sets, "node")
    )
    shingle_counts = (
        large_group_sets.select("anchor", "node", explode("shingles").alias("shingle"))
        .groupBy("anchor", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("n_holders"))
    )
    unique_counts = (
        shingle_counts.filter("n_holders = 1")
        .groupBy("anchor", "node")
        .agg(count("*").alias("n_private"))
    )
    n_shared = col("n_shingles") - ifnull("n_private", lit(0))
    with_counts = candidates.join(unique_counts, ["anchor", "node"], "left")
    return with_counts.filter(100 * n_shared >= percent * col("n_shingles")).drop(
        "n_private"
    )


def _tiles(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition probes and non-probes into blocks. Each block pair with at least one probe block is a tile."""
    is_probe = col("is_probe")
    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    node_hash = xxhash64("node")
    node_block = when(is_probe, pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(node_hash, other_blocks)
    )
    n_blocks = probe_blocks + other_blocks
    paired_blocks = F.filter(
        indexes(when(is_probe, n_blocks).otherwise(probe_blocks)),
        lambda block: block != node_block,
    )
    tiles = transform(
        paired_blocks,
        lambda block: least(node_block, block) * n_blocks + greatest(node_block, block),
    )
    with_block_counts = lookup_join(
        candidates, _block_counts(candidates, block_shingles), ["anchor"], "inner"
    )
    return with_block_counts.select(
        "anchor", "node", "component", "is_probe", tiles.alias("tiles")
    )


def _spanning_links(tile: pa.Table, percent: int) -> pa.Table:
    """Return spanning forest edges connecting all similar sets in a tile: at most n - 1 edges for n components."""
    sizes = tile["n_shingles"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    shingle_ids = (
        tile["shingles"]
        .combine_chunks()
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    shingle_counts = np.bincount(shingle_ids)
    is_shared = shingle_counts[shingle_ids] > 1
    is_candidate = (
        100 * np.bincount(row_indices[is_shared], minlength=len(sizes))
        >= percent * sizes
    )
    keep_mask = is_shared & is_candidate[row_indices]
    shingle_ids = shingle_ids[keep_mask]
    row_indices = row_indices[keep_mask]
    offsets = np.searchsorted(row_indices, np.arange(len(sizes) + 1))

    edges = []
    for probe in np.flatnonzero(is_candidate & tile["is_probe"].to_numpy()):
        in_probe = np.zeros(len(shingle_counts), bool)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
        intersection_sizes = np.bincount(
            row_indices[in_probe[shingle_ids]], minlength=len(sizes)
        )
        merged_labels = np.union1d(
            labels[_is_similar(intersection_sizes, sizes + sizes[probe], percent)],
            labels[probe],
        )
        edges += [(label, merged_labels[0]) for label in merged_labels[1:]]
        labels[np.isin(labels, merged_labels)] = merged_labels[0]
    high, low = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"high": high, "low": low})
