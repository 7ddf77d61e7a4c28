"""Evaluation of ranked lists against the recordings that users actually played.

Recommendations and relevant recordings are kept as one row per entry and matched with an equi-join. Only
hit positions are collected per user, so row size does not grow with a user's history. These per-user
*results* (``n_relevant`` and ``hits``) are the input to every ranking metric.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    col,
    collect_list,
    count,
    count_if,
    isnan,
    isnotnull,
    isnull,
    when,
)

from earshot.columns import LIST_LENGTH, NDCG_CUTOFF, item_column
from earshot.functions import metrics
from earshot.operators.ordering import top_k_by_play_count, top_k_by_score
from earshot.operators.skew import join_skew_aware

MAP_AND_NDCG = ("mean_ap", "ndcg_at_10")
ALL_METRICS = (*MAP_AND_NDCG, "precision_at_100")


def count_relevant(relevant: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each user's relevant recordings, which must be distinct, as ``n_relevant``."""
    return relevant.groupBy(*by, "user_id").agg(count("*").alias("n_relevant"))


def match_lists(
    recommendations: DataFrame,
    relevant: DataFrame,
    by: Sequence[str] = (),
    audience: DataFrame | None = None,
) -> DataFrame:
    """Find each user's hit positions within each ``by`` group.

    ``recommendations`` has one row per ``list_pos``, with no duplicate recordings in a list. It is joined to
    ``relevant`` on the recording and on whichever of ``user_id`` and ``by`` both sides have.
    Every user in ``relevant`` is evaluated, with or without a list, unless ``audience`` (``by``,
    ``user_id``, ``n_relevant``) specifies the users to evaluate.
    """
    group_keys = [*by, "user_id"]
    join_keys = [
        item_column(recommendations),
        *(
            key
            for key in group_keys
            if key in recommendations.columns and key in relevant.columns
        ),
    ]
    hits = (
        relevant.join(recommendations, join_keys)
        .groupBy(*group_keys)
        .agg(array_sort(collect_list("list_pos")).alias("hits"))
    )
    users = count_relevant(relevant, by) if audience is None else audience
    return users.join(hits, group_keys, "left").withColumn(
        "hits", metrics.coalesce_hits(col("hits"))
    )


def user_metric(name: str) -> Column:
    """Return the per-user expression whose mean over users is the named metric."""
    hits = col("hits")
    n_relevant = col("n_relevant")
    if name == "mean_ap":
        return metrics.average_precision(hits, n_relevant)
    if name == "ndcg_at_10":
        return metrics.ndcg(hits, n_relevant, NDCG_CUTOFF)
    if name == "precision_at_100":
        return metrics.precision(hits, LIST_LENGTH)
    raise ValueError(f"unknown metric {name!r}; choose from {ALL_METRICS}")


def summarize(
    results: DataFrame, by: Sequence[str] = (), names: Sequence[str] = MAP_AND_NDCG
) -> DataFrame:
    """Average the named metrics over the ``n_users`` of each group in a single pass."""
    means = [avg(user_metric(name)).alias(name) for name in names]
    return results.groupBy(*by).agg(count("*").alias("n_users"), *means)


def match_reranked(
    scored: DataFrame, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Rank held-out pairs by model score and match them against each user's ``k`` most played recordings.

    Users with no scored pairs are excluded.
    """
    relevant = top_k_by_play_count(ratings, k)
    eval_users = count_relevant(relevant).join(
        scored.select("user_id").distinct(), "user_id"
    )
    recommendations = top_k_by_score(scored, k).select(
        "user_id", "list_pos", item_column(scored)
    )
    return match_lists(recommendations, relevant, audience=eval_users)


def summarize_observed(
    scored: DataFrame, ratings: DataFrame, by: Sequence[str] = (), k: int = LIST_LENGTH
) -> DataFrame:
    """Compute MAP and NDCG for the pairs that a model could score, ranked by their actual listen counts.

    This measures coverage of each user's ``k`` most played recordings, not ranking quality. The list and
    the ground truth are ordered by the same counts, so the m hits occupy positions 1 to m, and both
    metrics can be computed from m without sorting. Users with no scored pairs are excluded.
    """
    relevant_by_user = top_k_by_play_count(ratings, k).groupBy("user_id")
    thresholds = relevant_by_user.agg(
        count("*").alias("n_relevant"), F.min("listen_count").alias("bar")
    )
    pairs = scored.filter(~isnan("score")).select(*by, "user_id", "listen_count")
    hit_counts = (
        join_skew_aware(pairs, thresholds, "user_id", skew_of=ratings)
        .groupBy(*by, "user_id", "n_relevant")
        .agg(count_if(col("listen_count") >= col("bar")).alias("n_hits"))
    )
    n_hits = col("n_hits")
    n_relevant = col("n_relevant")
    ndcg = metrics.ideal_dcg(n_hits, NDCG_CUTOFF) / metrics.ideal_dcg(
        n_relevant, NDCG_CUTOFF
    )
    return hit_counts.groupBy(*by).agg(
        count("*").alias("n_users"),
        avg(n_hits / n_relevant).alias("mean_ap"),
        avg(ndcg).alias("ndcg_at_10"),
    )


def compute_error_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the RMSE of ``score`` against ``listen_count``. Null scores are excluded and counted in ``n_dropped``.

    ``zero_rmse`` is the baseline error of predicting 0 for the same pairs.
    """
    actual = when(isnotnull("score"), col("listen_count"))
    return scored.groupBy(*by).agg(
        count("score").alias("n_scored"),
        count_if(isnull("score")).alias("n_dropped"),
        metrics.root_mean_square(col("score") - actual).alias("rmse"),
        metrics.root_mean_square(actual).alias("zero_rmse"),
    )
