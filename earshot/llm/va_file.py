"""Exact top-k search by inner product in a vector-approximation file (Weber, Schek and Blott, VLDB 1998).

Each dimension is quantized into a few cells, and a vector is approximated by its cell indices. Scanning the
approximations gives lower and upper bounds on every score. Exact vectors are then read in descending order
of upper bound, until the k-th result beats the next bound. With the negated score as the distance, this is
ascending order of the distance's lower bound. The index is a table with one row per size-bounded shard.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    greatest,
    lit,
    sequence,
    size,
)
from pyspark.sql.types import IntegralType

from earshot.functions.hashing import hash_bucket
from earshot.limits import ConfigLimit, shuffle_partitions
from earshot.operators.ordering import top_k_per_group

# Target number of vector elements per shard.
ELEMENTS_PER_SHARD = ConfigLimit("spark.earshot.llm.shardNumbers", 2**18)

# A tile pairs a strip of at most this many shards with a query block under the same size limit.
SHARDS_PER_STRIP = 16

# Tiles are hash-partitioned across tasks, so each task needs several to balance the load.
TILES_PER_TASK = 4

# Number of score bounds that a scan holds in memory at once.
ELEMENTS_PER_SCAN = 2**19

# Cells are widened by this relative tolerance to cover floating-point error in the bounds.
ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class VaFile:
    """A vector index. ``shards`` is an ordinary table that can be written and read back."""

    shards: DataFrame
    n_shards: int
    width: int
    bits: int
    number_type: str

    def search(
        self, queries: DataFrame, k: int, exclude_own_id: bool = False
    ) -> DataFrame:
        """Return each query's ``k`` highest scores as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

        Queries use the same schema as indexed vectors, and invalid ones are dropped. Ties go to the smaller
        id. If there are fewer than ``k`` candidates, all are returned. Queries with the same id share one top-k list.
        Each pair of query block and shard strip is cogrouped as a separate tile, so neither side is broadcast.
        Running top-k lists carry over between shards, so later shards read only the vectors that could qualify.
        """
        if k < 1:
            raise ValueError(f"k must be positive, got {k}")
        if _element_type(queries) != self.number_type:
            raise ValueError(
                "queries and indexed vectors must both be integers or both be floats"
            )
        queries, bits, n_tasks = (
            _filter_valid_vectors(queries).distinct(),
            self.bits,
            shuffle_partitions(queries.sparkSession),
        )
        n_blocks, n_strips = _plan_tiles(
            _count_shards(queries, queries.count(), self.width), self.n_shards, n_tasks
        )
        first_tile = hash_bucket(n_blocks, "vec_id").cast("long") * n_strips
        strip_tiles = sequence(
            col("shard") % n_strips, lit(n_blocks * n_strips - 1), lit(n_strips)
        )
        sides = [
            queries.withColumn(
                "tile", explode(sequence(first_tile, first_tile + (n_strips - 1)))
            ),
            self.shards.withColumn("tile", explode(strip_tiles)),
        ]
        tiled_queries, tiled_shards = (
            side.repartition(n_tasks, "tile") for side in sides
        )
        candidates = tiled_queries.groupBy("tile").cogroup(tiled_shards.groupBy("tile"))
        candidates = candidates.applyInArrow(
            lambda block, strip: _search_tile(block, strip, bits, k, exclude_own_id),
            f"query_id long, vec_id long, score {self.number_type}",
        )
        top_k = top_k_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select(
            "query_id", col("list_pos").alias("rank"), "vec_id", "score"
        )


def build_va_file(vectors: DataFrame, bits: int = 5) -> VaFile:
    """Index every valid row of ``vec_id`` and ``vector``, quantized to ``bits`` bits per dimension.

    A row is invalid if its id or vector is null, or an element is null or not finite. Short and empty vectors
    are zero-padded. Duplicate rows are separate candidates. Integer vectors are scored with 64-bit
    integers, so their scores must fit in that range. Empty input gives an index that returns no results.
    """
    if not 1 <= bits <= 8:
        raise ValueError(f"bits must be from 1 to 8, got {bits}")
    valid_df = _filter_valid_vectors(vectors)
    element_type = _element_type(vectors)
    n_rows, width = valid_df.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    n_shards = _count_shards(valid_df, n_rows, width)

    def build_shard_row(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        shard = Shard.of(
            np.asarray(rows["vec_id"]), _pad_vectors(rows["vector"], width), bits
        )
        return pa.table({"shard": rows["shard"][:1], **shard.columns(bits)})

    schema = f"shard long, ids binary, lows binary, highs binary, cells binary, vectors array<{element_type}>"
    sharded_df = valid_df.withColumn(
        "shard", hash_bucket(n_shards, "vec_id").cast("long")
    )
    return VaFile(
        sharded_df.groupBy("shard").applyInArrow(build_shard_row, schema),
        n_shards,
        width,
        bits,
        element_type,
    )


@dataclass(frozen=True)
class Shard:
    """Vectors sorted by id, their quantized ``cells``, and the min and max value in each cell of each dimension."""

    ids: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> "Shard":
        """Build a shard, dividing each dimension's distinct values evenly among its cells."""
        lows, highs = np.zeros((2, 2**bits, vectors.shape[1]))
        cells = np.zeros(vectors.shape, np.uint8)
        for dimension, column in enumerate(vectors.T):
            values, inverse = np.unique(column, return_inverse=True)
            value_to_cell = np.arange(len(values)) * 2**bits // len(values)
            used_cells, starts, counts = np.unique(
                value_to_cell, return_index=True, return_counts=True
            )
            lows[used_cells, dimension], highs[used_cells, dimension] = (
                values[starts],
                values[starts + counts - 1],
            )
            cells[:, dimension] = value_to_cell[inverse]
        return cls(ids, lows, highs, cells, vectors)

    @classmethod
    def from_row(cls, row: pa.Table, bits: int) -> "Shard":
        """Deserialize a shard from a row produced by ``columns``."""
        ids = np.frombuffer(row["ids"][0].as_py(), np.int64)
        lows, highs = (
            np.frombuffer(row[name][0].as_py()).reshape(2**bits, -1)
            for name in ("lows", "highs")
        )
        vectors = np.asarray(row["vectors"][0].values).reshape(len(ids), -1)
        cell_bits = np.unpackbits(
            np.frombuffer(row["cells"][0].as_py(), np.uint8), count=vectors.size * bits
        )
        cells = np.packbits(
            cell_bits.reshape(-1, bits), axis=1, bitorder="little"
        ).reshape(vectors.shape)
        return cls(ids, lows, highs, cells, vectors)

    def columns(self, bits: int) -> dict[str, list]:
        """Serialize the shard as one row, packing each cell index into ``bits`` bits."""
        cells = np.packbits(
            np.unpackbits(
                self.cells.reshape(-1, 1), axis=1, count=bits, bitorder="little"
            )
        )
        packed = {
            "ids": self.ids,
            "lows": self.lows,
            "highs": self.highs,
            "cells": cells,
        }
        return {name: [array.tobytes()] for name, array in packed.items()} | {
            "vectors": [self.vectors.ravel()]
        }

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
        so_far: Sequence["Found"] = (),
    ) -> list["Found"]:
        """Return each query's top ``k`` from this shard and the results in ``so_far``, skipping its excluded id."""
        lows, highs = (
            np.take_along_axis(edges, self.cells, axis=0)
            for edges in (self.lows, self.highs)
        )
        centers = (lows + highs) / 2
        radii = (highs - lows) / 2 + ROUNDING_TOLERANCE * (np.abs(lows) + np.abs(highs))
        results = list(so_far) or [Found(self.ids[:0], self.vectors[:0, 0], 0)] * len(
            queries
        )
        batch_size = max(1, ELEMENTS_PER_SCAN // len(self.ids))
        kth = max(0, len(self.ids) - k)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(float)
            estimates = batch @ centers.T
            errors = np.abs(batch) @ radii.T
            if excluded_ids is not None:
                estimates[
                    excluded_ids[start : start + batch_size, None] == self.ids
                ] = -np.inf
            for query_idx, (estimate, error) in enumerate(
                zip(estimates, errors), start
            ):
                top_k = results[query_idx]
                threshold = (
                    top_k.scores[-1]
                    if len(top_k.ids) == k
                    else np.partition(estimate - error, kth)[kth]
                )
                results[query_idx] = self._refine(
                    queries[query_idx], estimate + error, threshold, top_k, k
                )
        return results

    def _refine(
        self,
        query: np.ndarray,
        upper_bounds: np.ndarray,
        threshold: float,
        so_far: "Found",
        k: int,
    ) -> "Found":
        """Score candidates exactly by descending upper bound, in growing batches, until no more can enter the top k."""
        candidates = np.flatnonzero(
            (upper_bounds >= threshold) & (upper_bounds > -np.inf)
        )
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        ids, scores, n_read = so_far.ids, so_far.scores, 0
        while n_read < len(candidates) and (
            len(ids) < k or upper_bounds[candidates[n_read]] >= scores[-1]
        ):
            batch = candidates[n_read : n_read + max(k, n_read // 2)]
            ids = np.concatenate([ids, self.ids[batch]])
            scores = np.concatenate(
                [scores, np.einsum("vd,d->v", self.vectors[batch], query)]
            )
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            n_read = n_read + len(batch)
        return Found(ids, scores, so_far.n_read + n_read)


@dataclass(frozen=True)
class Found:
    """A query's top-k results over the shards searched, and the number of exact vectors read to confirm them."""

    ids: np.ndarray
    scores: np.ndarray
    n_read: int


def _plan_tiles(n_query_shards: int, n_shards: int, n_tasks: int) -> tuple[int, int]:
    """Return block and strip counts for the largest square tiles that keep all tasks busy. Larger tiles shuffle less."""
    for tile_size in range(SHARDS_PER_STRIP, 0, -1):
        n_blocks = math.ceil(n_query_shards / tile_size)
        n_strips = math.ceil(n_shards / tile_size)
        if n_blocks * n_strips >= TILES_PER_TASK * n_tasks:
            break
    return n_blocks, n_strips


def _search_tile(
    block: pa.Table, strip: pa.Table, bits: int, k: int, exclude_own_id: bool
) -> pa.Table:
    if not len(block) or not len(strip):
        empty_ids = pa.array([], pa.int64())
        empty_scores = pa.array([], strip["vectors"].type.value_type)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": empty_scores}
        )
    shards = [Shard.from_row(strip.slice(i, 1), bits) for i in range(len(strip))]
    query_ids, queries, results = (
        np.asarray(block["vec_id"]),
        _pad_vectors(block["vector"], shards[0].vectors.shape[1]),
        [],
    )
    for shard in shards:
        results = shard.search(
            queries, k, query_ids if exclude_own_id else None, results
        )
    return pa.table(
        {
            "query_id": np.repeat(query_ids, [len(result.ids) for result in results]),
            "vec_id": np.concatenate([result.ids for result in results]),
            "score": np.concatenate([result.scores for result in results]),
        }
    )


def _pad_vectors(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``width``. Truncated elements would only be multiplied by zero."""
    vectors = pc.list_slice(vectors, 0, width)
    values = np.asarray(pc.list_flatten(vectors))
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < np.asarray(pc.list_value_length(vectors))[:, None]] = (
        values
    )
    return matrix


def _element_type(vectors: DataFrame) -> str:
    return (
        "long"
        if isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"),
        col("vector").cast(f"array<{_element_type(vectors)}>"),
    )
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    return typed_df.filter(col("vec_id").isNotNull() & is_finite)


def _count_shards(vectors: DataFrame, n_rows: int, width: int) -> int:
    return max(
        1, math.ceil(n_rows * width / ELEMENTS_PER_SHARD.of(vectors.sparkSession))
    )
