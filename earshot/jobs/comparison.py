"""Resumable end-to-end workflow: audit and split the data, then fit and compare three models."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from earshot.jobs.preparation import audit_duplicates, encoded_ratings, prepare
from earshot.models.als import fit_als
from earshot.models.factors import FactorModel
from earshot.models.protocols import match_catalog
from earshot.models.warp import fit_warp
from earshot.operators.evaluation import summarize
from earshot.operators.popularity import match_popular, build_popular_lists
from earshot.operators.ratings import held_out, select_split
from earshot.session import run_concurrently
from earshot.sources.prepared import read_splits
from earshot.sources.scratch import write_table
from earshot.sources.store import Store
from earshot.sources.tables import read_table


def compare_models(
    spark: SparkSession,
    history_path: str,
    small_history_path: str,
    test_path: str,
    output: str,
) -> DataFrame:
    """Compare popularity, ALS and WARP by MAP and precision@100 on the same users and catalog.

    Each stage is a single commit to the store at ``output``. Rerunning an interrupted job with the
    same arguments skips the completed stages and runs the rest.
    """
    for path in (history_path, small_history_path, test_path):
        read_table(spark, path)
    store = Store(spark, output)
    run_stage = partial(_run_stage, store)

    run_stage(
        "duplicate_total",
        lambda path: write_table(audit_duplicates(spark, small_history_path), path),
    )
    run_stage("splits", lambda path: prepare(spark, history_path, test_path, path))
    run_stage(
        "ratings",
        lambda path: write_table(
            encoded_ratings(read_splits(spark, store.path("splits"))), path
        ),
    )
    train_df = select_split(store.read("ratings"), "train")
    training_stages = {
        "popularity": lambda path: write_table(build_popular_lists(train_df), path),
        "als": lambda path: fit_als(train_df).save(path),
        "warp": lambda path: fit_warp(train_df).save(path),
    }
    run_concurrently(
        spark, [partial(run_stage, name, fit) for name, fit in training_stages.items()]
    )
    run_stage(
        "comparison", lambda path: write_table(_build_comparison_report(store), path)
    )
    return store.read("comparison")


def _run_stage(store: Store, name: str, write: Callable[[str], object]) -> None:
    if not store.has(name):
        with store.commit(name) as commit:
            write(commit.path(name))


def _build_comparison_report(store: Store) -> DataFrame:
    relevant_df = held_out(store.read("ratings"))
    group_cols = ["split_name"]
    hits_by_model = {
        "popularity": match_popular(
            store.read("popularity"), relevant_df, by=group_cols
        )
    }
    for name in ("als", "warp"):
        hits_by_model[name] = match_catalog(
            FactorModel.load(store.spark, store.path(name)), relevant_df, group_cols
        )
    reports = [
        summarize(hits_df, group_cols, ["mean_ap", "precision_at_100"]).select(
            lit(name).alias("model_name"), "*"
        )
        for name, hits_df in hits_by_model.items()
    ]
    return reduce(DataFrame.union, reports)
