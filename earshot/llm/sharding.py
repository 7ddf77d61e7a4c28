"""Cutting a corpus into shards of near equal bytes by histogram sort, with built-in functions only."""

import math
from bisect import bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, row_number, xxhash64

from earshot.functions.vectors import constant_array
from earshot.limits import shuffle_partitions
from earshot.llm.expressions import coalesce_text, temp_column_name
from earshot.llm.splitters import (
    LOWEST_KEY,
    Splitter,
    SplitTarget,
    search_sorted,
    find_splitters,
    make_sort_key,
)
from earshot.sources.scratch import materialize, release

# Runs are hashed to tasks, so each task needs several for the load to be even.
RUNS_PER_TASK = 8


def shard_by_bytes(
    documents: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    group_tolerance: float = 0.025,
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus 1), ``shard`` and ``slot`` (gap-free from 0 in each shard).

    Documents are ordered by a hash of their text, which shuffles the corpus and puts equal texts side
    by side. Splitters are refined on keys and sizes alone, until each is within ``tolerance`` of a
    shard's size from its ideal place, or as near as whole documents allow. Equal texts stay in one
    shard unless that would miss the place by more than ``group_tolerance`` and by more than the
    largest document. The documents are then exchanged once. Further splitters cut each shard into
    runs, so no task sorts a whole shard or a whole group of copies.

    A null text has size 1, like an empty one. Null ids and repeated rows get slots too; rows equal in
    id and text take neighboring ones. With few documents, some shards stay empty. No rows give no rows.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, got {n_shards}")
    key = make_sort_key(xxhash64("text"), xxhash64("doc_id"))
    size = octet_length(coalesce_text("text")).cast("long") + 1
    keyed = materialize(documents.select(key.alias("key"), size.alias("weight")))
    shard_starts, run_starts = _find_shard_boundaries(
        keyed, n_shards, tolerance, group_tolerance
    )
    release(keyed)

    shard_of_run = [bisect_right(shard_starts, start) - 1 for start in run_starts]
    first_slots = [
        start.rows - shard_starts[shard].rows
        for start, shard in zip(run_starts, shard_of_run)
    ]
    order = temp_column_name("order")
    run = temp_column_name("run")
    placed = documents.withColumns({"size": size, order: key})
    placed = placed.withColumn(
        run, search_sorted([start.key for start in run_starts[1:]], col(order))
    )
    place_in_run = row_number().over(Window.partitionBy(run).orderBy(order)) - 1
    positions = {
        "shard": constant_array(shard_of_run, "int")[col(run)],
        "slot": constant_array(first_slots, "long")[col(run)] + place_in_run,
    }
    return placed.withColumns(positions).drop(order, run)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, each file in slot order, to a path that must not exist."""
    sharded.sortWithinPartitions("shard", "slot").write.mode(
        "errorifexists"
    ).partitionBy("shard").parquet(path)


def _find_shard_boundaries(
    keyed: DataFrame, n_shards: int, tolerance: float, group_tolerance: float
) -> tuple[list[Splitter], list[Splitter]]:
    """Find, in key order, where each shard starts and where each run does."""
    total, largest = (
        value or 0 for value in keyed.agg(F.sum("weight"), F.max("weight")).first()
    )
    n_runs = math.ceil(
        RUNS_PER_TASK * shuffle_partitions(keyed.sparkSession) / n_shards
    )
    shard_size = total / n_shards
    run_size = total / n_shards / n_runs
    slack = tolerance * shard_size, max(group_tolerance * shard_size, largest)
    shards = [SplitTarget(shard * shard_size, *slack) for shard in range(1, n_shards)]
    runs = [
        SplitTarget(run * run_size, run_size / 2)
        for run in range(n_shards * n_runs)
        if run % n_runs
    ]
    starts = [Splitter(LOWEST_KEY, 0, 0), *find_splitters(keyed, shards + runs)]
    return sorted(starts[:n_shards]), sorted(set(starts))
