"""Queries that fit and use the WARP ranking model."""

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs.serving import publish
from earshot.jobs.warp import select_epoch, train_precision
from earshot.models.factors import FactorModel
from earshot.models.retrieval import recommend
from earshot.models.warp import fit_warp
from earshot.operators.dictionary import build_catalog
from earshot.operators.ratings import select_split
from earshot.plans.inputs import (
    history_ratings,
    write_prepared_splits,
    load_train_ratings,
)
from earshot.sources.scratch import new_scratch_path
from earshot.sources.tables import DataFolder


def warp_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit one epoch on the train split over the full catalog, save the model and return its factors and biases."""
    return (
        _fit_model(spark, data_dir)
        .save(output or new_scratch_path(spark, "warp-model"))
        .entities()
    )


def warp_recommend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit on the train split, then publish the model and the top 100 recordings for each training user."""
    model = _fit_model(spark, data_dir)
    return publish(
        recommend(model), output or new_scratch_path(spark, "recommendations"), model
    )


def warp_train_precision(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Prepare the splits, fit the model and report training precision at 100 against a random baseline."""
    return train_precision(spark, write_prepared_splits(spark, data_dir, output))


def warp_epoch_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train for five epochs, evaluate each on the validation split and save the best model."""
    ratings = history_ratings(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "warp-epochs")
    return select_epoch(
        select_split(ratings, "train"), select_split(ratings, "val"), output_dir
    )


def _fit_model(spark: SparkSession, data_dir: str) -> FactorModel:
    data = DataFolder(spark, data_dir)
    return fit_warp(
        load_train_ratings(spark, data_dir), build_catalog(data.history(), data.test())
    )
