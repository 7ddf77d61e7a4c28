"""WARP experiments: training-set precision and epoch selection."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, try_divide

from earshot.columns import LIST_LENGTH, item_column
from earshot.models.protocols import match_catalog
from earshot.models.retrieval import recommend
from earshot.models.settings import WarpConfig
from earshot.models.warp import (
    DEFAULT_SETTING,
    WarpTrainer,
    fit_warp,
    initial_state,
    to_model,
)
from earshot.operators.evaluation import match_lists, summarize, user_metric
from earshot.operators.ratings import build_matrix, count_listens
from earshot.operators.skew import join_skew_aware, split_by_bloom_filter
from earshot.session import run_concurrently
from earshot.sources.prepared import read_splits
from earshot.sources.scratch import materialize, release, scratch_scope
from earshot.sources.store import Store


def train_precision(
    spark: SparkSession,
    splits_dir: str,
    setting: WarpConfig = DEFAULT_SETTING,
    epochs: int = 1,
) -> DataFrame:
    """Fit WARP on the prepared train split and report precision@100 on that same split.

    All recordings in the dictionary are ranked. ``chance_precision`` is the expected precision of random lists.
    """
    splits = read_splits(spark, splits_dir)
    matrix = build_matrix(materialize(count_listens(splits.train)), splits.dictionary)
    train_df = materialize(
        matrix.cells.select(
            col("user_idx").alias("user_id"), "recording_intid", "listen_count"
        )
    )
    model = fit_warp(train_df, splits.dictionary, setting, epochs)
    report_df = match_catalog(model, train_df).agg(
        count("*").alias("n_users"),
        lit(splits.dictionary.count()).cast("long").alias("n_recordings"),
        coalesce(F.sum("n_relevant"), lit(0)).alias("n_pairs"),
        avg(user_metric("precision_at_100")).alias("precision_at_100"),
    )
    denominator = col("n_users").cast("double") * greatest(
        "n_recordings", lit(LIST_LENGTH)
    )
    return report_df.withColumn("chance_precision", try_divide("n_pairs", denominator))


def select_epoch(
    train_df: DataFrame,
    val_df: DataFrame,
    output: str,
    setting: WarpConfig = DEFAULT_SETTING,
    epochs: int = 5,
) -> DataFrame:
    """Train WARP and report validation precision after each epoch, for users present in both splits.

    Each epoch is checkpointed to the store at ``output``, so an interrupted run resumes from the last one.
    The store's ``model`` entry holds the model from the best epoch, with ties broken by the earliest.
    """
    store = Store(train_df.sparkSession, output)
    remaining_epochs = range(len(store.parts("results")) + 1, epochs + 1)
    if remaining_epochs:
        with scratch_scope(store.spark):
            _train_and_record(store, train_df, val_df, setting, remaining_epochs)
    results_df = store.read("results")
    return results_df.withColumn(
        "is_best", col("epoch_no") == _best_epoch(results_df.collect())
    )


def _train_and_record(
    store: Store,
    train_df: DataFrame,
    val_df: DataFrame,
    setting: WarpConfig,
    epochs: range,
) -> None:
    """Run the given epochs, evaluating and committing each one while the next one trains."""
    start_state_df = (
        store.read("state")
        if epochs.start > 1
        else materialize(initial_state(train_df, setting=setting))
    )
    trainer = WarpTrainer(train_df, start_state_df, setting)
    warm_val_df = materialize(
        join_skew_aware(
            val_df, train_df.select("user_id").distinct(), "user_id", "left_semi"
        )
    )

    def evaluate_and_commit(state_df: DataFrame, epoch: int) -> None:
        with scratch_scope(store.spark), store.commit(f"epoch-{epoch}") as commit:
            model = to_model(commit.replace("state", state_df), train_df, setting)
            candidates_df, _ = split_by_bloom_filter(
                recommend(model), warm_val_df, ["user_id", item_column(train_df)]
            )
            report_df = summarize(
                match_lists(candidates_df, warm_val_df), names=["precision_at_100"]
            )
            commit.append(
                "results", report_df.select(lit(epoch).alias("epoch_no"), "*")
            )
            if _best_epoch(commit.read("results").collect()) == epoch:
                model.save(commit.path("model"))

    state_df = trainer.run_epoch(start_state_df, epochs.start)
    for epoch in epochs[:-1]:
        jobs = [
            partial(evaluate_and_commit, state_df, epoch),
            partial(trainer.run_epoch, state_df, epoch + 1),
        ]
        _, next_state_df = run_concurrently(store.spark, jobs)
        release(state_df)
        state_df = next_state_df
    evaluate_and_commit(state_df, epochs[-1])


def _best_epoch(results: list[Row]) -> int:
    return min(
        results, key=lambda row: (-(row.precision_at_100 or 0), row.epoch_no)
    ).epoch_no
