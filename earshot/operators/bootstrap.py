"""Percentile bootstrap confidence intervals for a mean, using distributed resampling."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, percentile

from earshot.functions.hashing import hash_bucket
from earshot.limits import shuffle_partitions
from earshot.operators.skew import join_skew_aware
from earshot.sources.scratch import materialize

# Every value is drawn about once per resample, so blocks are kept small to parallelize that work.
MAX_BLOCK_ROWS = 8192


def bootstrap_mean(
    rows: DataFrame,
    by: str,
    value_col: str,
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Compute ``n_users``, the ``mean`` of a per-user value, ``ci_low`` and ``ci_high`` for each group.

    This is the standard bootstrap (n draws with replacement), so it also applies to very small groups.
    Each group's users are hashed into blocks. One multinomial sample per resample allocates the n draws
    across the blocks, and each block then draws its allocation from its own values.
    """
    spark = rows.sparkSession
    values = materialize(rows.select(by, "user_id", col(value_col).alias("value")))
    group_stats = materialize(
        values.groupBy(by).agg(count("*").alias("n_users"), avg("value").alias("mean"))
    )
    n_blocks = ceil(col("n_users") / MAX_BLOCK_ROWS)
    blocks = join_skew_aware(values, group_stats, by).select(
        by, hash_bucket(n_blocks, "user_id").alias("block"), "value"
    )
    group_field = f"{by} {values.schema[by].dataType.simpleString()}"

    def allocate_draws(block_sizes: pa.Table) -> pa.Table:
        block_sizes = block_sizes.sort_by("block")
        counts = block_sizes["count"].to_numpy()
        draws = np.random.default_rng(seed).multinomial(
            counts.sum(), counts / counts.sum(), n_resamples
        )
        return block_sizes.select([by, "block"]).append_column(
            "draws", pa.array(list(draws.T))
        )

    def resample_block(block: pa.Table, allocation: pa.Table) -> pa.Table:
        population = np.sort(block["value"].to_numpy())
        rng = np.random.default_rng([seed, allocation["block"][0].as_py() + 1])
        totals = [
            rng.choice(population, n_draws).sum()
            for n_draws in allocation["draws"][0].as_py()
        ]
        return pa.table(
            {
                by: pa.repeat(allocation[by][0], n_resamples),
                "resample": np.arange(n_resamples),
                "total": totals,
            }
        )

    block_sizes = blocks.groupBy(by, "block").count()
    allocations = block_sizes.groupBy(by).applyInArrow(
        allocate_draws, f"{group_field}, block int, draws array<long>"
    )
    left, right = (
        df.repartition(shuffle_partitions(spark), by, "block").groupBy(by, "block")
        for df in (blocks, allocations)
    )
    totals = left.cogroup(right).applyInArrow(
        resample_block, f"{group_field}, resample long, total double"
    )
    tail_prob = (1 - confidence) / 2
    resample_sums = totals.groupBy(by, "resample").agg(
        F.sum(col("total").cast("decimal(38, 18)")).alias("total")
    )
    bounds = resample_sums.groupBy(by).agg(
        percentile("total", [tail_prob, 1 - tail_prob]).alias("bounds")
    )
    low, high = (col("bounds")[index] / col("n_users") for index in (0, 1))
    return group_stats.join(bounds, by).select(
        by, "n_users", "mean", low.alias("ci_low"), high.alias("ci_high")
    )
