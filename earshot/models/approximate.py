"""Approximate top-k recommendations using an index over vector norms and directions.

Exact retrieval must assume that any shard could contain a vector aligned with the user's. Here recordings are
also clustered by direction, and each *cell* (one centroid, one norm band) has a measured angular
radius. Scores in a cell are bounded above by

    cell's max norm * user's norm * cos(angle to the cell's centroid - radius).

Few vectors lie near their cell's boundary, and fewer still on the side closest to the user. A cell is therefore
searched only if this bound, computed with a fraction of the radius, exceeds the user's score threshold
(``floor``, their current k-th best score).

Large searches pack many cells into one shard, so that a user is shuffled once for all of them. Cells are still
pruned individually, so packing does not affect the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, log2, when

from earshot.columns import LIST_LENGTH
from earshot.functions.arrow import from_matrix, to_list_array, to_matrix
from earshot.functions.hashing import hash_bucket
from earshot.functions.vectors import constant_array, elementwise
from earshot.limits import TILE_ROWS
from earshot.models.factors import FactorModel
from earshot.models.retrieval import longest_first, search_in_waves
from earshot.models.tiles import BAND_SIZE, BOUND_SLACK, Band
from earshot.sources.scratch import materialize

CLUSTERING_PASSES = 4

# Number of vectors compared against all centroids per batch.
VECTOR_BATCH = 256

# Cells are packed into shared shards, up to the tile size, if the number of (user, shard) pairs would exceed this.
MAX_REQUESTS = 2**18


@dataclass(frozen=True)
class Cones:
    """Bounding cones for ascending ``cells``: unit centroids (``axes``), angular ``radii``, max norms (``longest``)."""

    cells: np.ndarray
    axes: np.ndarray
    radii: np.ndarray
    longest: np.ndarray

    def take(self, selection: np.ndarray) -> "Cones":
        """Select cells by index or by mask."""
        return Cones(*(values[selection] for values in vars(self).values()))

    def bounds(self, user_factors: np.ndarray) -> np.ndarray:
        """Compute the score upper bound for each user and cell."""
        angles = np.arccos(np.clip(_l2_normalize(user_factors) @ self.axes.T, -1, 1))
        cosines = np.cos(np.clip(angles - self.radii, 0, math.pi / 2))
        return (
            np.linalg.norm(user_factors, axis=1, keepdims=True)
            * cosines
            * self.longest
            * BOUND_SLACK
        )


class _CellGroup(Band):
    """Recordings from several cells. A cell is pruned for a user unless its bound exceeds their score threshold."""

    def __init__(
        self,
        columns: np.ndarray,
        traits: np.ndarray,
        norms: np.ndarray,
        cells: np.ndarray,
        cones: Cones,
    ):
        Band.__init__(self, columns, traits, norms)
        unique_cells, self._cell_of = np.unique(cells[columns], return_inverse=True)
        self._cones = cones.take(np.searchsorted(cones.cells, unique_cells))

    def search(
        self,
        user_factors: np.ndarray,
        rows: np.ndarray,
        thresholds: np.ndarray,
        heard: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = self._cones.bounds(user_factors[rows]) > thresholds[rows, None]
        is_active = is_candidate.any(axis=1)
        scores = self.score(user_factors, rows[is_active], heard)
        return rows[is_active], scores + np.where(
            is_candidate[is_active], 0, -np.inf
        ).take(self._cell_of, axis=1)


def recommend_approximately(
    model: FactorModel, k: int = LIST_LENGTH, slack: float = 0.6, seed: int = 42
) -> DataFrame:
    """Return the approximate top ``k`` recordings per user, with exact scores.

    Nearly all results score as high as those from exact retrieval. ``slack`` is the fraction of each cell's radius
    used in the bound. At 1, no higher score is missed; lower values search fewer cells. The same algorithm is
    used regardless of catalog size.
    """
    model = model.without_bias()
    catalog = longest_first(model)
    n_recordings = catalog.count()
    tile_rows = TILE_ROWS.of(catalog.sparkSession)
    centroids = _fit_centroids(
        catalog, model.n_factors, max(1, math.isqrt(n_recordings)), seed
    )
    # Cell 0 holds the 2k highest-norm vectors and seeds every user's top-k. Each later band is twice the previous one.
    band = floor(log2(greatest(col("place") / k, lit(1)))).cast("int")
    cell = when(band > 0, band * len(centroids) + col("direction")).otherwise(0)
    indexed = materialize(
        _assign_nearest_centroid(catalog, centroids)
        .withColumn("cell", cell)
        .drop("unit")
    )

    # Collects one row per cell: about sqrt(n) * log(n) rows for a catalog of size n.
    cell_stats = (
        indexed.filter("cell > 0")
        .groupBy("cell")
        .agg(count("*"), F.max("angle"), F.max("norm"))
    )
    cells, sizes, radii, max_norms = map(
        np.asarray, cell_stats.toArrow().sort_by("cell").columns
    )
    bands, centroid_ids = np.divmod(cells, len(centroids))
    cones = Cones(cells, centroids[centroid_ids], slack * radii, max_norms)
    target_rows = min(tile_rows, model.users.count() * n_recordings // MAX_REQUESTS)
    # Leading bands share cell 0's shard as long as they fit. The rest are deferred to later waves.
    is_deferred = k * 2.0 ** (bands + 1) > target_rows
    first_shards = np.zeros(cells.max(initial=0) + 1, int)
    shard_counts = np.ones(cells.max(initial=0) + 1, int)
    shard_counts[cells] = np.ceil(sizes / tile_rows)
    first_shards[cells[is_deferred]] = list(
        _assign_cells_to_shards(
            bands[is_deferred],
            sizes[is_deferred],
            shard_counts[cells[is_deferred]],
            target_rows,
        )
    )
    first_shard, n_shards = (
        constant_array(values.tolist(), "int")[indexed.cell]
        for values in (first_shards, shard_counts)
    )

    deferred_cones = (
        cones.take(bands == band_id) for band_id in np.unique(bands[is_deferred])
    )
    waves = [
        partial(
            _request_candidate_shards,
            group,
            first_shards[group.cells],
            shard_counts[group.cells],
        )
        for group in deferred_cones
    ]
    sharded = indexed.withColumn(
        "shard", first_shard + hash_bucket(n_shards, "recording_intid")
    )
    return search_in_waves(
        model,
        sharded,
        waves,
        k,
        staging=partial(_build_band_stages, cones, len(centroids)),
    )


def _assign_cells_to_shards(
    bands: np.ndarray, sizes: np.ndarray, widths: np.ndarray, target_rows: int
) -> Iterator[int]:
    """Yield each cell's first shard ID (1-based). Consecutive cells in a band share a shard up to ``target_rows``."""
    shard, shard_rows, current_band = 0, 0, None
    for band, size, n_shards in zip(bands, sizes, widths):
        if band != current_band or shard_rows + size > target_rows:
            shard = shard + 1
            shard_rows = 0
            current_band = band
        yield shard
        shard = shard + n_shards - 1
        shard_rows = shard_rows + size


def _build_band_stages(
    cones: Cones, n_directions: int, recordings: pa.Table, traits: np.ndarray
) -> list[list[Band]]:
    """Build one search stage per norm band in a shard."""
    cells = np.asarray(recordings["cell"])
    norms = np.linalg.norm(traits, axis=1)
    stages = []
    cell_order = np.argsort(cells, kind="stable")
    for band in np.unique(cells // n_directions):
        columns = cell_order[cells[cell_order] // n_directions == band]
        chunks = map(
            np.sort, np.array_split(columns, math.ceil(len(columns) / BAND_SIZE))
        )
        groups = [
            (
                _CellGroup(chunk, traits, norms, cells, cones)
                if band
                else Band(chunk, traits, norms)
            )
            for chunk in chunks
        ]
        stages.append(sorted(groups, key=lambda group: -group.longest))
    return stages


def _fit_centroids(
    catalog: DataFrame, n_factors: int, n_directions: int, seed: int
) -> np.ndarray:
    """Cluster all vectors with randomly initialized spherical k-means. Only one sum per cluster is collected."""
    centroids = _l2_normalize(
        np.random.default_rng(seed).normal(size=(n_directions, n_factors))
    )
    for _ in range(CLUSTERING_PASSES):
        total = elementwise("sum(unit[{i}])", n_factors).alias("total")
        sums = (
            _assign_nearest_centroid(catalog.select("features"), centroids)
            .groupBy("direction")
            .agg(total)
            .toArrow()
        )
        centroids = _l2_normalize(
            to_matrix(sums.sort_by("direction")["total"], n_factors)
        )
    return centroids


def _assign_nearest_centroid(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each row's ``unit`` vector, nearest centroid index (``direction``) and ``angle`` to that centroid."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            normalized = _l2_normalize(to_matrix(batch["features"], centroids.shape[1]))
            cosines = np.clip(normalized @ centroids.T, -1, 1)
            new_columns = [
                from_matrix(normalized),
                cosines.argmax(axis=1),
                np.arccos(cosines.max(axis=1)) * normalized.any(axis=1),
            ]
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                [*batch.column_names, "unit", "direction", "angle"],
            )

    return vectors.mapInArrow(
        assign_batches,
        f"{vectors.schema.toDDL()}, unit array<double>, direction long, angle double",
    )


def _request_candidate_shards(
    cones: Cones, firsts: np.ndarray, widths: np.ndarray, users: DataFrame
) -> DataFrame:
    """Add the ``shards`` of one band whose upper bound exceeds each user's score threshold.

    ``shards`` is null if even the band's max norm cannot exceed the threshold, which ends that user's search.
    """
    _, starts = np.unique(firsts, return_index=True)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            thresholds = batch["floor"].to_numpy(zero_copy_only=False)
            is_active = (
                np.asarray(batch["norm"]) * (cones.longest.max() * BOUND_SLACK)
                > thresholds
            )
            bounds = cones.bounds(
                to_matrix(batch["features"], cones.axes.shape[1])[is_active]
            )
            shard_mask = np.logical_or.reduceat(
                bounds > thresholds[is_active, None], starts, axis=1
            ).repeat(widths[starts], 1)
            shards = to_list_array(
                (firsts[0] + shard_mask.nonzero()[1]).astype(np.int32),
                shard_mask.sum(axis=1),
            )
            yield batch.append_column(
                "shards", shards.take(pa.array(is_active.cumsum() - 1, mask=~is_active))
            )

    return users.mapInArrow(route_batches, f"{users.schema.toDDL()}, shards array<int>")


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, VECTOR_BATCH)
        for batch in batches
        for start in range(0, len(batch), VECTOR_BATCH)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
