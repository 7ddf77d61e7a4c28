"""Explain implicit ALS recommendations (Hu, Koren and Volinsky, ICDM 2008, section 5).

A user's vector is inv(A) @ sum((1 + c) * v) over the vectors v in their listening history, so a score y . x
decomposes into one term per heard recording: (1 + c) * y @ inv(A) @ v. The largest term is the explanation.
Histories are split into chunks of bounded size to spread heavy users across tasks. Histories and recommendation
lists hold only IDs, and each block of chunks receives a single copy of the vectors it needs.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    size,
    sort_array,
    struct,
)

from earshot.columns import LIST_LENGTH, RANKING_DECIMALS
from earshot.functions.arrow import to_list_array, lookup_indices, to_matrix
from earshot.functions.hashing import hash_bucket
from earshot.functions.vectors import is_valid_vector
from earshot.limits import TILE_ROWS
from earshot.models.blocks import (
    apply_to_blocks,
    block_capacity,
    count_blocks,
    sql_type,
)
from earshot.models.factors import FactorModel
from earshot.models.packing import gram_of
from earshot.models.retrieval import recommend
from earshot.models.settings import AlsConfig
from earshot.operators.ordering import add_row_numbers
from earshot.operators.ratings import encode_ratings
from earshot.operators.skew import join_skew_aware
from earshot.sources.scratch import materialize

EXPLANATION_SCHEMA = "list_pos int, recording_msid string, score double, because_msid string, contribution double"
SOLUTION_SCHEMA = "features array<double>, sums array<double>"


def recommend_with_explanations(
    vectors: DataFrame, ratings: DataFrame, setting: AlsConfig, k: int = LIST_LENGTH
) -> DataFrame:
    """Solve for user factors from the recording factors and return each user's top ``k`` unheard recordings.

    ``because_msid`` is the heard recording with the largest ``contribution`` to the ``score``, with ties broken
    by the smaller key. Recordings without a valid vector are ignored, as are users who heard only such recordings.
    """
    spark = ratings.sparkSession
    valid_vectors = vectors.filter(
        is_valid_vector("features", setting.n_factors)
    ).select("recording_msid", "features")
    recordings = add_row_numbers(valid_vectors, ["recording_msid"], "recording_intid")
    item_factors = recordings.drop("recording_msid")
    gram = _compute_gram_matrix(valid_vectors, setting.n_factors)
    history = materialize(
        encode_ratings(
            ratings.select("user_id", "recording_msid", "listen_count"), recordings
        )
    )
    chunk_counts = materialize(
        history.groupBy("user_id").agg(
            ceil(count("*") / TILE_ROWS.of(spark)).alias("n_pieces")
        )
    )
    capacity = block_capacity(spark, 8 * setting.n_factors)
    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = count_blocks(
        history.count() + k * chunk_counts.count(), capacity, 1, n_cores
    )

    block = hash_bucket(
        n_blocks, "user_id", hash_bucket(col("n_pieces"), "recording_intid")
    ).alias("block")
    by_chunk = join_skew_aware(history, chunk_counts, "user_id").groupBy(
        "user_id", block, (col("n_pieces") > 1).alias("is_split")
    )
    aggregated = by_chunk.agg(
        sort_array(collect_list(struct("recording_intid", "listen_count"))).alias("own")
    )
    array_columns = {
        "heard": col("own.recording_intid"),
        "counts": col("own.listen_count"),
    }
    chunks = materialize(aggregated.withColumns(array_columns).drop("own"))

    solve = partial(_solve_chunks, gram, setting)
    solved = materialize(
        _map_blocks_with_vectors(
            chunks, col("heard"), item_factors, n_blocks, solve, SOLUTION_SCHEMA
        )
    )
    merged = (
        solved.filter(size("sums") > 0)
        .groupBy("user_id")
        .applyInArrow(_make_chunk_merger(gram), solved.schema)
    )
    split_users = materialize(merged)
    users = solved.filter(size("sums") == 0).union(split_users)
    top_k = recommend(
        FactorModel(users, item_factors, setting.n_factors),
        k,
        history,
        RANKING_DECIMALS,
    )
    ranked_ids = sort_array(collect_list(struct("list_pos", "recording_intid")))[
        "recording_intid"
    ].alias("listed")
    inputs = materialize(
        chunks.join(top_k.groupBy("user_id").agg(ranked_ids), "user_id").join(
            users, "user_id"
        )
    )

    def explain(condition: Column) -> DataFrame:
        required_ids = concat("heard", "listed")
        func = partial(_explain_chunks, gram, setting)
        return _map_blocks_with_vectors(
            inputs.filter(condition),
            required_ids,
            recordings,
            n_blocks,
            func,
            EXPLANATION_SCHEMA,
        )

    explanations = explain(~col("is_split"))
    if split_users.isEmpty():
        return explanations
    top_contributor = F.min(
        struct(
            -F.round("contribution", RANKING_DECIMALS),
            "because_msid",
            "contribution",
            "score",
        )
    )
    candidates = explain(col("is_split")).groupBy(
        "user_id", "list_pos", "recording_msid"
    )
    return explanations.union(
        candidates.agg(top_contributor.alias("best"))
        .select("*", "best.*")
        .select(*explanations.columns)
    )


def _map_blocks_with_vectors(
    pieces: DataFrame,
    required_ids: Column,
    recordings: DataFrame,
    n_blocks: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    columns_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each block of chunks and the recordings in their ``required_ids`` arrays.

    The output schema is ``user_id`` followed by ``columns_ddl``.
    """
    routes = pieces.select(
        "block", explode(required_ids).alias("recording_intid")
    ).distinct()
    schema = f"user_id {sql_type(pieces, 'user_id')}, {columns_ddl}"
    return apply_to_blocks(
        pieces, routes.join(recordings, "recording_intid"), n_blocks, func, schema
    )


def _solve_chunks(
    gram: np.ndarray, setting: AlsConfig, pieces: pa.Table, recordings: pa.Table
) -> pa.Table:
    """Compute user ``features`` for unsplit histories and partial ``sums`` for split ones, leaving the other empty."""
    item_factors = to_matrix(recordings["features"], len(gram))
    features = []
    partial_sums = []
    histories = zip(
        _to_numpy_arrays(pieces["heard"], recordings),
        _to_numpy_arrays(pieces["counts"]),
        pieces["is_split"].to_pylist(),
    )
    for heard, counts, is_split in histories:
        sums = _normal_equation_terms(
            item_factors[heard], setting.alpha * counts, setting.reg
        )
        features.append([] if is_split else np.linalg.inv(gram + sums[:-1]) @ sums[-1])
        partial_sums.append(sums.ravel() if is_split else [])
    return _build_solution_table(pieces["user_id"], features, partial_sums)


def _make_chunk_merger(gram: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Return a function that merges the partial ``sums`` of one user's chunks and solves for their ``features``."""

    def merge_chunks(pieces: pa.Table) -> pa.Table:
        sums = np.sum(sorted(pieces["sums"].to_pylist()), axis=0).reshape(-1, len(gram))
        return _build_solution_table(
            pieces["user_id"][:1],
            [np.linalg.inv(gram + sums[:-1]) @ sums[-1]],
            [sums.ravel()],
        )

    return merge_chunks


def _explain_chunks(
    gram: np.ndarray, setting: AlsConfig, pieces: pa.Table, recordings: pa.Table
) -> pa.Table:
    """For each recommendation, find the recording in each history chunk that contributes most to its score."""
    item_factors = to_matrix(recordings["features"], len(gram))
    msids = recordings["recording_msid"].combine_chunks()
    item_indices = (
        _to_numpy_arrays(pieces[name], recordings) for name in ("heard", "listed")
    )
    rows = zip(
        range(len(pieces)),
        *item_indices,
        *(_to_numpy_arrays(pieces[name]) for name in ("counts", "features", "sums")),
    )
    results = [(*[np.empty(0, np.int32)] * 4, np.empty(0), np.empty(0))]
    for row, heard, recommended, counts, user_vector, sums in rows:
        history = item_factors[heard]
        weights = setting.alpha * counts
        positions = np.arange(len(recommended), dtype=np.int32)
        total = (
            sums.reshape(-1, len(gram))
            if len(sums)
            else _normal_equation_terms(history, weights, setting.reg)
        )
        terms = (
            item_factors[recommended]
            @ np.linalg.inv(gram + total[:-1])
            @ (history.T * (1 + weights))
        )
        best = np.round(terms, RANKING_DECIMALS).argmax(axis=1)
        scores = (item_factors[recommended] * user_vector).sum(axis=1)
        results.append(
            (
                np.full_like(positions, row),
                positions + 1,
                recommended,
                heard[best],
                scores,
                terms[positions, best],
            )
        )
    chunk_indices, positions, recommended, contributors, scores, terms = map(
        np.concatenate, zip(*results)
    )
    columns = {
        "user_id": pieces["user_id"].take(chunk_indices),
        "list_pos": positions,
        "recording_msid": msids.take(recommended),
    }
    return pa.table(
        {
            **columns,
            "score": scores,
            "because_msid": msids.take(contributors),
            "contribution": terms,
        }
    )


def _compute_gram_matrix(recordings: DataFrame, n_factors: int) -> np.ndarray:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (gram_of(to_matrix(batch["features"], n_factors)) for batch in batches),
            np.zeros((n_factors,) * 2),
        )
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    sums = dict(
        recordings.mapInArrow(sum_batches, "cell long, part double")
        .groupBy("cell")
        .sum("part")
        .collect()
    )
    return np.array([sums.get(cell, 0.0) for cell in range(n_factors**2)]).reshape(
        n_factors, -1
    )


def _normal_equation_terms(
    history: np.ndarray, weights: np.ndarray, reg: float
) -> np.ndarray:
    """Return a chunk's contribution to the user's matrix A, with its right-hand side contribution as the last row."""
    matrix = (history.T * weights) @ history + reg * len(history) * np.eye(
        history.shape[1]
    )
    return np.vstack([matrix, (1 + weights) @ history])


def _build_solution_table(
    user_ids: pa.ChunkedArray, features: list, sums: list
) -> pa.Table:
    columns = (
        to_list_array(np.concatenate([[], *rows]), np.array([*map(len, rows)]))
        for rows in (features, sums)
    )
    return pa.table([user_ids, *columns], names=["user_id", "features", "sums"])


def _to_numpy_arrays(
    column: pa.ChunkedArray, recordings: pa.Table | None = None
) -> list[np.ndarray]:
    """Convert a list column to one NumPy array per row. If ``recordings`` is given, map IDs to its row indices."""
    lists = column.combine_chunks()
    values = (
        lists.flatten()
        if recordings is None
        else lookup_indices(lists.flatten(), recordings["recording_intid"])
    )
    return np.split(np.asarray(values), np.cumsum(lists.value_lengths())[:-1])
