"""Recommendations and ground truth as the array columns ``pred_music`` and ``true_music``.

Spark's ``RankingEvaluator`` and most external tools expect one such row per user or list, so exports use
that format regardless of data size. Within the library, use ``join_user_lists_chunked`` or
``earshot.operators.evaluation``, where row size does not grow with a user's history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from earshot.columns import LIST_LENGTH, NDCG_CUTOFF, item_column
from earshot.functions import metrics
from earshot.functions.hashing import hash_bucket
from earshot.operators.ratings import get_distinct_pairs, filter_identified_listens
from earshot.operators.skew import get_salt_bucket_counts


def collect_relevant_sets(ratings: DataFrame) -> DataFrame:
    """Collect each user's recordings, which must be distinct, into the array ``true_music``, sorted ascending."""
    return ratings.groupBy("user_id").agg(
        sort_array(collect_list(item_column(ratings))).alias("true_music")
    )


def collect_ranked_lists(
    recommendations: DataFrame, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Collect ranked rows into the array ``pred_music``, best first. An empty ``by`` yields exactly one row."""
    entries = sort_array(
        collect_list(
            struct("list_pos", col(item_column(recommendations)).alias("item"))
        )
    )
    return recommendations.groupBy(*by).agg(entries["item"].alias("pred_music"))


def join_shared_list(relevant: DataFrame, ranked: DataFrame) -> DataFrame:
    """Add a single shared list, given as ranked rows, to every row of ``relevant`` as ``pred_music``."""
    shared_list = collect_ranked_lists(ranked, by=()).scalar().alias("pred_music")
    return relevant.select(
        *relevant.drop("true_music").columns, shared_list, "true_music"
    )


def join_user_lists(user_lists: DataFrame, listens: DataFrame) -> DataFrame:
    """Join each user's ``pred_music`` to all the recordings they played. Users missing either are dropped."""
    return user_lists.join(
        collect_relevant_sets(get_distinct_pairs(filter_identified_listens(listens))),
        "user_id",
    )


def join_user_lists_chunked(user_lists: DataFrame, listens: DataFrame) -> DataFrame:
    """Join like ``join_user_lists``, but hash a skewed user's recordings into several chunks of bounded size.

    Each chunk is a row identified by ``piece``. The caller must combine hits across chunks before computing a metric.
    """
    n_chunks = get_salt_bucket_counts(filter_identified_listens(listens), "user_id")
    n_chunks = lit(1) if n_chunks is None else n_chunks
    chunks = filter_identified_listens(listens).groupBy(
        "user_id", hash_bucket(n_chunks, "recording_msid").alias("piece")
    )
    replicated_lists = user_lists.withColumn(
        "piece", explode(sequence(lit(0), n_chunks - 1))
    )
    relevant_chunks = chunks.agg(
        sort_array(collect_set("recording_msid")).alias("true_music")
    )
    return replicated_lists.join(relevant_chunks, ["user_id", "piece"])


def mean_average_precision(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mean average precision over users as ``mean_ap``."""
    return pairs.groupBy(*by).agg(
        avg(metrics.average_precision(_hits(), _n_relevant())).alias("mean_ap")
    )


def mean_ndcg(
    pairs: DataFrame, k: int = NDCG_CUTOFF, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean NDCG over users as ``ndcg_at_<k>``."""
    return pairs.groupBy(*by).agg(
        avg(metrics.ndcg(_hits(), _n_relevant(), k)).alias(f"ndcg_at_{k}")
    )


def mean_precision(
    pairs: DataFrame, k: int = LIST_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Compute mean precision over users as ``precision_at_<k>``."""
    return pairs.groupBy(*by).agg(
        avg(metrics.precision(_hits(), k)).alias(f"precision_at_{k}")
    )


def _hits() -> Column:
    return metrics.hit_positions(col("pred_music"), col("true_music"))


def _n_relevant() -> Column:
    return array_size("true_music")
