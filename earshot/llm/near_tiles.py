"""Co-locate and compare documents that share an index key, without materializing candidate pairs.

A *tile* is a size-bounded partition of documents processed by one task. The task compares signatures,
verifies candidates on the full shingle sets, and returns only enough edges to connect the matches. A
tile assignment table maps each ``node`` to a ``tile`` and a ``side``: nodes on side 0 are all compared
with each other, while side 1 is compared only with side 2.

Documents are first compared within a *primary bucket* (``home``) shared by most of their neighbors. A
bucket too large for one tile is hash-partitioned twice with different salts, which connects a cluster of
near-duplicates in linear time. After that, a document is sent only to blocks where it shares a key with
a document it has neither been compared with nor connected to. This covers every pair that shares a key.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from earshot.functions.hashing import hash_bucket
from earshot.limits import ConfigLimit
from earshot.llm.batches import offsets_to_row_indices
from earshot.llm.minhash import HammingIndex, ShingleSets, shingle_sets
from earshot.sources.scratch import materialize

# Target block size, in shingles. A tile holds one or two blocks.
BLOCK_SHINGLES = ConfigLimit("spark.earshot.llm.blockShingles", 2**20)

# Fixed load added per document on top of its shingles. This bounds the number of documents in a block.
DOCUMENT_OVERHEAD = 384


def assign_primary_buckets(memberships: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``load``, primary bucket (``home``) and that bucket's block count (``n_blocks``).

    ``memberships`` has one row per node and shared ``key``, with the key's smallest node as ``leader``.
    The bucket is found by following the smallest leader for only two hops, so long chains do not form huge buckets.
    """
    load = (F.max("n_shingles") + DOCUMENT_OVERHEAD).alias("load")
    leaders = materialize(
        memberships.groupBy("node").agg(F.min("leader").alias("leader"), load)
    )
    buckets = materialize(
        leaders.join(
            leaders.select("node", "leader").toDF("leader", "home"), "leader"
        ).drop("leader")
    )
    return materialize(_with_block_count(buckets, "home"))


def exclude_nodes(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Remove the given nodes from their primary buckets and recompute the block counts."""
    remaining = materialize(buckets.drop("n_blocks").join(nodes, "node", "left_anti"))
    return materialize(_with_block_count(remaining, "home"))


def assign_primary_tiles(buckets: DataFrame) -> DataFrame:
    """Assign each node to its primary bucket's tile, or to two tiles if the bucket spans multiple blocks."""
    salted = buckets.withColumn(
        "deal", explode(sequence(lit(1), least("n_blocks", lit(2))))
    )
    tile = concat_ws("/", "home", "deal", hash_bucket(col("n_blocks"), "deal", "node"))
    return salted.select("node", tile.alias("tile"), lit(0).alias("side"))


def assign_secondary_tiles(
    memberships: DataFrame, buckets: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign tiles for the pairs that share a key but were not resolved by the primary tiles.

    Nodes are split into groups, and a *closed* group needs no internal comparisons. A single-block bucket
    is closed because its nodes were all compared, and a multi-block component because its nodes are already
    connected. The remaining nodes of a large bucket form an open group.
    """
    with_roots = buckets.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = _with_block_count(
        materialize(with_roots.withColumnRenamed("n_blocks", "home_blocks")), "root"
    )
    is_large = col("n_blocks") > 1
    group = struct(
        "home",
        when(is_large, col("root")).otherwise(col("home")).alias("root"),
        (is_large | (col("home_blocks") == 1)).alias("closed"),
    )
    grouped = _with_block_count(
        materialize(with_roots.select("node", "load", group.alias("group"))), "group"
    )
    block = struct("group", hash_bucket(col("n_blocks"), "node").alias("piece")).alias(
        "block"
    )
    block_nodes = memberships.join(
        grouped.select("node", "group", block), "node"
    ).groupBy("key", "group", "block")
    block_nodes = materialize(block_nodes.agg(collect_list("node").alias("nodes")))

    def needs_comparison(other_block: Column) -> Column:
        return (other_block["group"] != col("group")) | ~col("group.closed")

    blocks_by_key = block_nodes.groupBy("key").agg(
        sort_array(collect_set("block")).alias("blocks")
    )
    targets = blocks_by_key.withColumn("group", explode(array_distinct("blocks.group")))
    targets = targets.select(
        "key", "group", F.filter("blocks", needs_comparison).alias("hosts")
    ).where("size(hosts) > 0")
    # Most of a block's keys map to the same target blocks, so deduplicate its nodes before replicating them per target.
    distinct_nodes = array_distinct(flatten(collect_list("nodes"))).alias("nodes")
    block_pairs = (
        block_nodes.join(materialize(targets), ["key", "group"])
        .groupBy("block", "hosts")
        .agg(distinct_nodes)
    )
    block_pairs = (
        block_pairs.withColumn("host", explode("hosts"))
        .groupBy("block", "host")
        .agg(distinct_nodes)
    )
    assignments = block_pairs.withColumn("node", explode("nodes"))
    source = col("block").cast("string")
    target = col("host").cast("string")
    side = when(source == target, 0).when(source < target, 1).otherwise(2)
    return assignments.select(
        "node",
        concat(least(source, target), greatest(source, target)).alias("tile"),
        side.alias("side"),
    )


def link_tile(tile: pa.Table, shingle_size: int, index: HammingIndex) -> pa.Table:
    """Find connected components of verified matches in a tile and map each non-root ``node`` to its ``root``."""
    tile = tile.sort_by("side")
    sides = np.asarray(tile["side"])
    nodes = np.asarray(tile["node"])
    sets = shingle_sets(tile["text"].combine_chunks(), shingle_size)
    signatures = np.ascontiguousarray(index.sign(sets).T)
    bitsets = _build_bitsets(sets)
    sizes = sets.sizes

    roots = nodes.copy()
    n_probe_rows = np.count_nonzero(sides < 2)
    for row in range(n_probe_rows):
        start = n_probe_rows if sides[row] else row + 1
        distances = (
            (signatures[:, start:] != signatures[:, row, None])
            .view(np.uint8)
            .sum(axis=0, dtype=np.uint8)
        )
        candidates = start + np.flatnonzero(
            (distances <= index.radius) & (roots[start:] != roots[row])
        )
        if len(candidates):
            nonzero = np.flatnonzero(bitsets[:, row])
            n_shared = np.bitwise_count(
                bitsets[np.ix_(nonzero, candidates)] & bitsets[nonzero, row, None]
            ).sum(axis=0, dtype=np.int64)
            matches = candidates[
                index.accepts(n_shared, sizes[row] + sizes[candidates] - n_shared)
            ]
            if len(matches):
                roots[np.isin(roots, roots[matches])] = roots[row]
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def _build_bitsets(sets: ShingleSets) -> np.ndarray:
    """Encode each set as a bitset column, with one bit per shingle that occurs in more than one set."""
    shingle_ids, _ = pd.factorize(sets.hashes)
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    bit_indices = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    set_indices = offsets_to_row_indices(sets.offsets)[shared_mask]
    bitsets = np.zeros(
        (np.count_nonzero(is_shared) // 64 + 1, len(sets.sizes)), np.uint64
    )
    np.add.at(
        bitsets.ravel(),
        bit_indices // 64 * bitsets.shape[1] + set_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitsets


def _with_block_count(nodes: DataFrame, group_col: str) -> DataFrame:
    n_blocks = ceil(F.sum("load") / BLOCK_SHINGLES.of(nodes.sparkSession)).alias(
        "n_blocks"
    )
    # Materializing the counts makes both sides of the join plain shuffles, so AQE can split skewed partitions.
    return nodes.join(materialize(nodes.groupBy(group_col).agg(n_blocks)), group_col)
