"""Hyperparameter tuning for the popularity baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when

from earshot.columns import LIST_LENGTH
from earshot.operators.evaluation import summarize
from earshot.operators.popularity import BETAS, match_popular, build_popular_lists
from earshot.operators.ratings import count_listens, held_out, select_split
from earshot.operators.splits import in_split
from earshot.sources.prepared import read_splits
from earshot.sources.scratch import materialize
from earshot.sources.tables import DataFolder

# Validation scores that are equal when rounded to this many decimals count as a tie.
TIE_DECIMALS = 9


def sweep_betas(
    spark: SparkSession,
    splits_dir: str,
    betas: Sequence[int] = BETAS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Build a popularity list per beta from the train split and evaluate it on all three prepared splits."""
    ratings_df = materialize(
        count_listens(read_splits(spark, splits_dir).listens(), ["split_name"])
    )
    lists_df = build_popular_lists(select_split(ratings_df, "train"), betas, k)
    return summarize(
        match_popular(lists_df, ratings_df, betas, ["split_name"]),
        ["beta", "split_name"],
    )


def select_beta(
    ratings_df: DataFrame,
    output_dir: str,
    betas: Sequence[int] = BETAS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Select the beta with the best validation MAP, write its list as ``popular_list``, and return its metrics.

    Ties are broken by the smaller beta. A split with no users scores 0.
    """
    spark = ratings_df.sparkSession
    lists_df = materialize(
        build_popular_lists(select_split(ratings_df, "train"), betas, k)
    )
    metrics_df = summarize(
        match_popular(lists_df, held_out(ratings_df), betas, ["split_name"]),
        ["beta", "split_name"],
    )
    agg_exprs = [
        coalesce(F.max(when(in_split(split), col(metric))), lit(0.0)).alias(
            f"{split}_{metric}"
        )
        for split, metric in (
            ("val", "mean_ap"),
            ("test", "mean_ap"),
            ("test", "ndcg_at_10"),
        )
    ]
    betas_df = spark.range(1).select(explode(lit(list(betas))).alias("beta"))
    per_beta_df = (
        metrics_df.unionByName(betas_df, allowMissingColumns=True)
        .groupBy("beta")
        .agg(*agg_exprs)
    )
    best_df = materialize(
        per_beta_df.orderBy(F.round("val_mean_ap", TIE_DECIMALS).desc(), "beta").limit(
            1
        )
    )
    DataFolder(spark, output_dir).write(
        popular_list=lists_df.join(best_df, "beta", "left_semi")
    )
    return best_df
