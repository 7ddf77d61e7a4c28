"""Queries that evaluate the ranked lists submitted by external recommenders."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import submissions
from earshot.operators.bootstrap import bootstrap_mean
from earshot.operators.evaluation import ALL_METRICS, summarize
from earshot.sources.tables import DataFolder


def list_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recommender's MAP, NDCG at 10 and precision at 100 on the test log."""
    return summarize(
        _evaluate_submissions(spark, data_dir), ["model_name"], ALL_METRICS
    )


def list_metrics_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and NDCG at each rank cutoff."""
    return submissions.metrics_by_cutoff(_evaluate_submissions(spark, data_dir))


def list_metrics_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recommender's ranking metrics by user activity band."""
    return submissions.metrics_by_activity(
        _evaluate_submissions(spark, data_dir), DataFolder(spark, data_dir).history()
    )


def list_paired_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of recommenders on their shared users to assess whether they differ significantly."""
    return submissions.compare_models_pairwise(_evaluate_submissions(spark, data_dir))


def list_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each recommender's MAP."""
    average_precision_df = submissions.compute_average_precision(
        _evaluate_submissions(spark, data_dir)
    )
    return bootstrap_mean(
        average_precision_df, "model_name", "average_precision"
    ).withColumnRenamed("mean", "mean_ap")


def list_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recommender's catalog coverage and popularity bias."""
    data = DataFolder(spark, data_dir)
    return submissions.catalog_coverage(data.candidate_lists(), data.history())


def _evaluate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return submissions.match_submissions(data.candidate_lists(), data.test())
