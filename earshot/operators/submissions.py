"""Evaluation of ranked lists submitted by external recommendation models.

A submission is a row of ``list_id``, ``model_name``, ``user_id`` and the array ``pred_music``. A null array
is treated as an empty list. Null entries and later duplicates keep their position but never count as hits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from earshot.columns import LIST_LENGTH
from earshot.functions import metrics
from earshot.operators.evaluation import summarize, user_metric
from earshot.operators.list_pairs import join_user_lists_chunked
from earshot.operators.ordering import top_k_per_group
from earshot.operators.ratings import get_distinct_pairs

LIST_KEY_COLUMNS = ["model_name", "user_id"]
CUTOFFS = (1, 5, 10, 20, 50, 100)

# Minimum number of history rows for each activity band, in descending order.
ACTIVITY_BANDS = {"1000+": 1000, "100-999": 100, "10-99": 10, "1-9": 1}

# Average precision values within this tolerance count as a tie.
TIE_TOLERANCE = 1e-9


def get_latest_lists(submissions: DataFrame) -> DataFrame:
    """Return the latest list (highest ``list_id``) for each model and user."""
    return top_k_per_group(submissions, LIST_KEY_COLUMNS, [desc("list_id")], 1).select(
        *LIST_KEY_COLUMNS, "pred_music"
    )


def get_top_k_arrays(submissions: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the distinct non-null recordings in the first ``k`` entries of each latest list as the array ``picks``."""
    top_k_items = array_compact(array_distinct(F.slice("pred_music", 1, k)))
    return get_latest_lists(submissions).select(
        *LIST_KEY_COLUMNS, coalesce(top_k_items, array()).alias("picks")
    )


def get_top_k_recordings(submissions: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return one row per distinct non-null recording in the first ``k`` entries of each latest list."""
    top_k_items = array_distinct(F.slice("pred_music", 1, k))
    return (
        get_latest_lists(submissions)
        .select(*LIST_KEY_COLUMNS, explode(top_k_items).alias("recording_msid"))
        .dropna()
    )


def match_submissions(submissions: DataFrame, log: DataFrame) -> DataFrame:
    """Find the hit positions of each latest list against a log, for users who have both a list and a listen.

    Lists are joined to each user's recordings once, as arrays, so their entries are never shuffled as separate rows.
    """
    hits = flatten(
        collect_list(metrics.hit_positions(col("pred_music"), col("true_music")))
    )
    per_list = join_user_lists_chunked(get_latest_lists(submissions), log).groupBy(
        *LIST_KEY_COLUMNS
    )
    return per_list.agg(
        F.sum(size("true_music")).alias("n_relevant"), sort_array(hits).alias("hits")
    )


def metrics_by_cutoff(
    results: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Report each model's mean precision, recall and NDCG at every cutoff."""
    hits = col("hits")
    n_relevant = col("n_relevant")
    cutoff_metrics = [
        struct(
            lit(cutoff).alias("cutoff"),
            count("*").alias("n_users"),
            avg(metrics.precision(hits, cutoff)).alias("mean_precision"),
            avg(metrics.recall(hits, n_relevant, cutoff)).alias("mean_recall"),
            avg(metrics.ndcg(hits, n_relevant, cutoff)).alias("mean_ndcg"),
        )
        for cutoff in sorted(set(cutoffs))
    ]
    per_model = results.groupBy("model_name").agg(
        array(*cutoff_metrics).alias("reports")
    )
    return per_model.select("model_name", inline("reports"))


def metrics_by_activity(results: DataFrame, history: DataFrame) -> DataFrame:
    """Report each model's MAP and NDCG by activity band, based on each user's row count in the history."""
    band_cases = [
        when(col("count") >= min_rows, band)
        for band, min_rows in ACTIVITY_BANDS.items()
    ]
    with_counts = results.join(history.groupBy("user_id").count(), "user_id", "left")
    with_bands = with_counts.withColumn(
        "activity_band", coalesce(*band_cases, lit("0"))
    )
    return summarize(with_bands, ["model_name", "activity_band"])


def compute_average_precision(results: DataFrame) -> DataFrame:
    """Compute ``average_precision`` for each model and user."""
    return results.select(
        *LIST_KEY_COLUMNS, user_metric("mean_ap").alias("average_precision")
    )


def compare_models_pairwise(results: DataFrame) -> DataFrame:
    """Compare each pair of models by average precision over the users they have in common.

    A user has one score per model regardless of how many lists were submitted, so pairs are
    generated from a small array and partially aggregated before the next shuffle.
    """
    model_scores = sort_array(
        collect_list(struct("model_name", "average_precision"))
    ).alias("values")
    per_user = compute_average_precision(results).groupBy("user_id").agg(model_scores)
    exploded = per_user.select("values", posexplode("values").alias("index", "a"))
    model_pairs = exploded.select(
        "a", explode(F.slice("values", col("index") + 2, size("values"))).alias("b")
    )
    ap_diff = col("a.average_precision") - col("b.average_precision")
    return model_pairs.groupBy(
        col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
    ).agg(
        count("*").alias("n_users"),
        avg(ap_diff).alias("mean_diff"),
        (stddev_samp(ap_diff) / sqrt(count("*"))).alias("std_error"),
        count_if(ap_diff > TIE_TOLERANCE).alias("a_wins"),
        count_if(ap_diff < -TIE_TOLERANCE).alias("b_wins"),
    )


def catalog_coverage(
    submissions: DataFrame, history: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Report each model's coverage of the history's catalog and the mean popularity of its recommendations."""
    pairs = get_distinct_pairs(history.filter(isnotnull("recording_msid")))
    catalog = pairs.groupBy("recording_msid").agg(count("user_id").alias("listeners"))
    listeners = coalesce("listeners", lit(0)).cast("double")
    coverage_stats = (
        get_top_k_recordings(submissions, k)
        .groupBy("model_name", "recording_msid")
        .count()
        .join(catalog, "recording_msid", "left")
        .groupBy("model_name")
        .agg(
            count("listeners").alias("n_known"),
            count_if(isnull("listeners")).alias("n_unknown"),
            (F.sum(listeners * col("count")) / F.sum("count")).alias("mean_listeners"),
        )
    )
    list_counts = submissions.groupBy("model_name").agg(
        count_distinct("user_id").alias("n_lists")
    )
    report = list_counts.join(coverage_stats, "model_name", "left").fillna(
        0, ["n_known", "n_unknown"]
    )
    coverage = try_divide(
        "n_known", history.agg(count_distinct("recording_msid")).scalar()
    )
    return report.select(
        "model_name",
        "n_lists",
        "n_known",
        "n_unknown",
        coverage.alias("coverage"),
        "mean_listeners",
    )
