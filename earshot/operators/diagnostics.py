"""Diagnostic reports on the data splits, for use before any model is fitted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from earshot.columns import LISTEN_KEY_COLUMNS, PAIR_KEY_COLUMNS
from earshot.operators.ratings import held_out, filter_identified_listens, select_split
from earshot.operators.skew import join_skew_aware
from earshot.operators.splits import in_split
from earshot.sources.scratch import materialize


def profile_splits(ratings: DataFrame) -> DataFrame:
    """Report each split's size, density and maximum listen count per user and per recording."""
    total_listens = F.sum("listen_count").alias("listens")
    per_user = ratings.groupBy("split_name", "user_id").agg(
        total_listens, count("*").alias("pairs")
    )
    user_stats = per_user.groupBy("split_name").agg(
        F.sum("listens").alias("n_listens"),
        count("*").alias("n_users"),
        F.sum("pairs").alias("n_pairs"),
        F.max("listens").alias("max_user_listens"),
    )
    per_recording = ratings.groupBy("split_name", "recording_msid").agg(total_listens)
    recording_stats = per_recording.groupBy("split_name").agg(
        count("*").alias("n_recordings"),
        F.max("listens").alias("max_recording_listens"),
    )
    density = col("n_pairs") / (col("n_users").cast("double") * col("n_recordings"))
    count_cols = ["n_listens", "n_users", "n_recordings", "n_pairs"]
    return user_stats.join(recording_stats, "split_name").select(
        "split_name",
        *count_cols,
        density.alias("density"),
        "max_user_listens",
        "max_recording_listens"
    )


def find_leaks(listens: DataFrame) -> DataFrame:
    """Count, per held-out split, listens that duplicate a train listen or are at or before the user's train cutoff."""
    counts = [count_if(in_split(name)).alias(name) for name in ("train", "val", "test")]
    occurrences = materialize(
        filter_identified_listens(listens)
        .groupBy(*LISTEN_KEY_COLUMNS)
        .agg(*counts)
        .drop("recording_msid")
    )
    cutoffs = (
        occurrences.filter(col("train") > 0)
        .groupBy("user_id")
        .agg(F.max("ts").alias("cut"))
    )
    holdout = occurrences.unpivot(
        ["user_id", "ts", "train"], ["val", "test"], "split_name", "rows"
    ).filter(col("rows") > 0)
    conditions = {
        "n_listens": lit(True),
        "copied_rows": col("train") > 0,
        "early_rows": col("ts") < col("cut"),
        "tied_rows": col("ts") == col("cut"),
    }
    totals = [
        F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        join_skew_aware(holdout, cutoffs, "user_id", "left")
        .groupBy("split_name")
        .agg(*totals)
    )


def classify_cold_start(ratings: DataFrame) -> DataFrame:
    """Summarize each held-out split by whether train contains the pair, both of its keys, only one or neither."""
    train = select_split(ratings, "train")
    holdout = held_out(ratings)
    pairs = holdout.join(
        train.select(*PAIR_KEY_COLUMNS, lit(True).alias("heard")),
        PAIR_KEY_COLUMNS,
        "left",
    )
    for key, flag in (("user_id", "warm_user"), ("recording_msid", "warm_recording")):
        pairs = join_skew_aware(
            pairs,
            train.select(key, lit(True).alias(flag)).distinct(),
            key,
            "left",
            skew_of=holdout,
        )
    pair_kind = (
        when(col("heard"), "heard")
        .when(col("warm_user") & col("warm_recording"), "new_pair")
        .when(col("warm_recording"), "cold_user")
        .when(col("warm_user"), "cold_recording")
        .otherwise("cold_both")
    )
    summary = pairs.groupBy("split_name", pair_kind.alias("pair_kind")).agg(
        count("*").alias("n_pairs"),
        F.sum("listen_count").alias("n_listens"),
        count_distinct("user_id").alias("n_users"),
    )
    return summary.withColumn(
        "pair_share",
        col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("split_name")),
    )
