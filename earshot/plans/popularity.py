"""Queries that build and evaluate the damped-popularity baseline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size

from earshot.jobs.popularity import select_beta, sweep_betas
from earshot.operators import popularity
from earshot.operators.audit import drop_duplicates
from earshot.operators.evaluation import summarize, user_metric
from earshot.operators.ratings import (
    count_listens,
    held_out,
    select_split,
    split_ratings,
)
from earshot.plans.inputs import (
    load_all_ratings,
    history_ratings,
    write_prepared_splits,
    load_purchase_log,
)
from earshot.session import run_concurrently
from earshot.sources.scratch import materialize, new_scratch_path
from earshot.sources.tables import DataFolder

# Purchases on or after this date are held out. Repeat purchases are rare, so little damping is needed.
PURCHASE_HISTORY_END = "2000-08-01"
PURCHASE_BETA = 16


def popularity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every recording in the full history by damped plays per listener."""
    return popularity.with_score(
        popularity.count_plays(count_listens(DataFolder(spark, data_dir).history()))
    )


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history's top 100 recordings by popularity score, for serving cold-start users."""
    return popularity.build_popular_lists(
        count_listens(DataFolder(spark, data_dir).history())
    ).drop("beta")


def recording_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every recording in the train split."""
    return popularity.rank_catalog(
        select_split(split_ratings(DataFolder(spark, data_dir).history()), "train")
    )


def popularity_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train split's top 100 recordings for each of the twelve damping values."""
    train = select_split(split_ratings(DataFolder(spark, data_dir).history()), "train")
    return popularity.build_popular_lists(train, popularity.BETAS)


def popularity_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prepare the splits and compute MAP and NDCG per split for each of the twelve damping values."""
    return sweep_betas(spark, write_prepared_splits(spark, data_dir, output))


def popularity_select_beta(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select the best damping value on val, write its popularity list and report its test metrics."""
    return select_beta(
        load_all_ratings(spark, data_dir),
        output or new_scratch_path(spark, "popular-list"),
    )


def popularity_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the popularity baseline's per-user ranking metrics on val and test."""
    return _evaluate_held_out(load_all_ratings(spark, data_dir)).select(
        "split_name",
        "user_id",
        "n_relevant",
        size("hits").cast("long").alias("n_hits"),
        user_metric("mean_ap").alias("average_precision"),
        user_metric("ndcg_at_10").alias("ndcg_at_10"),
    )


def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the popularity baseline's mean average precision on val."""
    return summarize(
        _evaluate_held_out(history_ratings(spark, data_dir)), names=["mean_ap"]
    )


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the popularity baseline's NDCG@10 on val."""
    return summarize(
        _evaluate_held_out(history_ratings(spark, data_dir)), names=["ndcg_at_10"]
    )


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the popularity baseline's precision@100 on val."""
    return summarize(
        _evaluate_held_out(history_ratings(spark, data_dir)), names=["precision_at_100"]
    )


def popularity_unheard_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user the 100 most popular recordings that they did not play in train."""
    ratings = load_all_ratings(spark, data_dir)
    return popularity.recommend_popular_unseen(
        select_split(ratings, "train"), ratings.select("user_id").distinct()
    )


def popularity_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline on each month, training only on listens from earlier months."""
    return summarize(
        popularity.backtest_by_month(DataFolder(spark, data_dir).history()),
        ["month_start"],
    )


def duplicate_effect_on_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline's val metrics on the raw and deduplicated history."""
    history = DataFolder(spark, data_dir).history()

    def evaluate_history(history_name: str) -> DataFrame:
        ratings = materialize(
            split_ratings(
                history
                if history_name == "raw"
                else materialize(drop_duplicates(history))
            )
        )
        n_train = (
            select_split(ratings, "train")
            .agg(coalesce(F.sum("listen_count"), lit(0)))
            .scalar()
        )
        metadata_columns = lit(history_name).alias("history_name"), n_train.alias(
            "n_train"
        )
        return summarize(_evaluate_held_out(ratings)).select(*metadata_columns, "*")

    raw_metrics, deduplicated_metrics = run_concurrently(
        spark,
        [partial(evaluate_history, "raw"), partial(evaluate_history, "deduplicated")],
    )
    return raw_metrics.union(deduplicated_metrics)


def purchase_log_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the purchase log by time and evaluate the 100 most popular parts against customers' later purchases."""
    cutoff_ts = lit(PURCHASE_HISTORY_END).cast("timestamp_ntz")
    history = materialize(
        load_purchase_log(spark, data_dir).filter(col("ts") < cutoff_ts)
    )
    return summarize(
        _evaluate_held_out(materialize(split_ratings(history)), PURCHASE_BETA)
    )


def _evaluate_held_out(
    ratings: DataFrame, beta: int = popularity.DEFAULT_BETA
) -> DataFrame:
    popular_lists = popularity.build_popular_lists(
        select_split(ratings, "train"), [beta]
    )
    return popularity.match_popular(
        popular_lists, held_out(ratings), [beta], ["split_name"]
    )
