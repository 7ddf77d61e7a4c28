"""Approximate aggregations using bounded-size sketches, for logs where exact results are too expensive.

All sketches are built map-side and then merged, so skewed keys do not create hot partitions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from earshot.columns import PAIR_KEY_COLUMNS
from earshot.operators.popularity import DEFAULT_BETA
from earshot.operators.ratings import count_listens, filter_identified_listens
from earshot.operators.skew import join_skew_aware
from earshot.operators.splits import TRAIN_FRACTION
from earshot.sources.scratch import materialize

# HyperLogLog with 2**14 registers: a standard error of 0.8%, in at most 16 KiB. Small sets take far less.
SKETCH_BITS = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)


def sketch_listeners(log: DataFrame) -> DataFrame:
    """Compute the exact ``listens`` count and a HyperLogLog ``listener_sketch`` for each recording."""
    sketch = hll_sketch_agg("user_id", SKETCH_BITS).alias("listener_sketch")
    return (
        filter_identified_listens(log)
        .groupBy("recording_msid")
        .agg(count("*").alias("listens"), sketch)
    )


def merge_listener_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches from several logs into one per recording. A returning listener counts once."""
    aggregates = F.sum("listens").alias("listens"), hll_union_agg(
        "listener_sketch"
    ).alias("listener_sketch")
    return sketches.groupBy("recording_msid").agg(*aggregates)


def estimate_popularity(sketches: DataFrame, beta: int = DEFAULT_BETA) -> DataFrame:
    """Compute ``listeners_est`` and the damped ``score`` from one sketch per recording."""
    listeners = greatest(
        lit(1), least("listens", _estimate_distinct_count("listener_sketch"))
    )
    estimates = sketches.select(
        "recording_msid", "listens", listeners.alias("listeners_est")
    )
    return estimates.withColumn("score", col("listens") / (col("listeners_est") + beta))


def estimate_profile(log: DataFrame) -> DataFrame:
    """Estimate distinct users, recordings and pairs per month and overall ('all') in one scan."""
    # Hash the keys first, because the sketch ignores empty strings.
    keys_by_measure = {
        "users_est": ["user_id"],
        "recordings_est": ["recording_msid"],
        "pairs_est": PAIR_KEY_COLUMNS,
    }
    sketches = [
        hll_sketch_agg(xxhash64(*keys), SKETCH_BITS).alias(name)
        for name, keys in keys_by_measure.items()
    ]
    month = trunc(col("ts").cast("date"), "month").alias("month")
    monthly_sketches = (
        filter_identified_listens(log)
        .groupBy(month)
        .agg(count("*").alias("n_listens"), *sketches)
    )
    periods = array(
        coalesce(date_format("month", "yyyy-MM"), lit("unknown")), lit("all")
    )
    merged = (
        monthly_sketches.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("n_listens").alias("n_listens"),
            *[hll_union_agg(name).alias(name) for name in keys_by_measure],
        )
    )
    return merged.withColumns(
        {name: _estimate_distinct_count(name) for name in keys_by_measure}
    )


def estimate_quantiles(
    log: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of listens per user, listeners per recording and listens per pair.

    Each estimate is an observed value, with a rank error of at most ``n_values / accuracy``.
    """
    ratings = materialize(count_listens(log))
    measures = {
        "user_listens": ratings.groupBy("user_id").agg(
            F.sum("listen_count").alias("value")
        ),
        "recording_listeners": ratings.groupBy("recording_msid").agg(
            count("*").alias("value")
        ),
        "pair_listens": ratings.withColumnRenamed("listen_count", "value"),
    }
    measure_dfs = [
        df.select(lit(name).alias("measure_name"), "value")
        for name, df in measures.items()
    ]
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        reduce(DataFrame.union, measure_dfs)
        .groupBy("measure_name")
        .agg(
            count("*").alias("n_values"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            "measure_name",
            "n_values",
            explode("quantiles").alias("pct", "quantile_est"),
        )
        .select("measure_name", "pct", "n_values", "quantile_est")
    )


def estimate_time_split(
    log: DataFrame, train_share: str | float = TRAIN_FRACTION, accuracy: int = 1000
) -> DataFrame:
    """Estimate each user's cutoff time at the ``train_share`` quantile, without sorting.

    Only users with at least two timestamped listens are included. ``n_train`` and ``n_val`` are
    exact counts of the listens at or before the cutoff and after it.
    """
    # The sketch uses doubles, which lose microsecond precision far from the epoch. The estimate is therefore
    # only used to select listens, and the cutoff is the latest actual timestamp among them.
    epoch_seconds = (
        col("ts") - lit("1970-01-01").cast(log.schema["ts"].dataType)
    ).cast("decimal(20, 6)")
    listen_times = log.select(
        "user_id", "ts", (epoch_seconds * 10**6).cast("double").alias("micros")
    ).dropna()
    cutoff = percentile_approx("micros", float(train_share), accuracy).alias("cut")
    per_user = listen_times.groupBy("user_id").agg(
        count("*").alias("n_listens"), cutoff
    )
    # The estimate depends on merge order, so materialize it before counting rows against it.
    cutoffs = materialize(per_user.filter(col("n_listens") >= 2))
    is_train = col("micros") <= col("cut")
    return (
        join_skew_aware(listen_times, cutoffs, "user_id")
        .groupBy("user_id", "n_listens")
        .agg(
            F.max(when(is_train, col("ts"))).alias("time_split"),
            count_if(is_train).alias("n_train"),
        )
        .withColumn("n_val", col("n_listens") - col("n_train"))
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Estimate a distinct count. Merging the sketch with itself makes the result independent of insertion order."""
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))
