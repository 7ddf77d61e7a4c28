"""Queries that score, evaluate and serve the factor model imported into the data folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from earshot.jobs.serving import add_new_users, publish, recommend_with_fallback
from earshot.models.approximate import recommend_approximately
from earshot.models.protocols import evaluate_model
from earshot.models.retrieval import recommend
from earshot.operators.evaluation import compute_error_metrics
from earshot.operators.ordering import top_k_by_score
from earshot.operators.ratings import count_listens
from earshot.plans.inputs import load_all_ratings, load_test_ratings, imported_model
from earshot.session import run_concurrently
from earshot.sources.scratch import materialize, new_scratch_path
from earshot.sources.tables import DataFolder


def rerank_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's test recordings by model score and keep the top 100."""
    scored = imported_model(spark, data_dir).score(load_test_ratings(spark, data_dir))
    return top_k_by_score(scored).select(
        "user_id", "list_pos", "recording_msid", "listen_count", "score"
    )


def score_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the model's scores against the test log's listen counts."""
    scored = imported_model(spark, data_dir).score(
        load_test_ratings(spark, data_dir), keep_cold=True
    )
    return compute_error_metrics(scored).select("n_scored", "n_dropped", "rmse")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-split RMSE against listen counts for the model and a baseline that always predicts 0."""
    scored = imported_model(spark, data_dir).score(
        load_all_ratings(spark, data_dir), keep_cold=True
    )
    return compute_error_metrics(scored, ["split_name"])


def stored_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on the test log, both reranking held-out pairs and ranking the full catalog."""
    model = imported_model(spark, data_dir)
    ratings = load_test_ratings(spark, data_dir)

    def evaluate_protocol(protocol: str) -> DataFrame:
        return evaluate_model(model, ratings, protocol).select(
            lit(protocol).alias("protocol"), "*"
        )

    rerank_metrics, catalog_metrics = run_concurrently(
        spark,
        [partial(evaluate_protocol, "rerank"), partial(evaluate_protocol, "catalog")],
    )
    return rerank_metrics.union(catalog_metrics)


def recommend_top_k(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each user's exact top 100 recordings from the full catalog."""
    return publish(
        recommend(imported_model(spark, data_dir)),
        output or new_scratch_path(spark, "recommendations"),
    )


def approx_recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 100 recordings per user using an approximate search of the catalog."""
    return recommend_approximately(imported_model(spark, data_dir))


def recommend_unheard_with_fallback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish 100 unheard recordings per known user, falling back to popularity for users the model cannot score."""
    data = DataFolder(spark, data_dir)
    ratings = materialize(count_listens(data.history()))
    recommendations = recommend_with_fallback(
        imported_model(spark, data_dir), ratings, data.user_vectors()
    )
    return publish(
        recommendations, output or new_scratch_path(spark, "recommendations")
    )


def fold_in_new_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fold in users missing from the model using their listens in the feed, returning one row per user and factor."""
    data = DataFolder(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "user-vectors")
    vectors = add_new_users(
        data.user_vectors(), imported_model(spark, data_dir), data.feed(), output_dir
    )
    factors = vectors.select(
        "user_id", posexplode("features").alias("factor_no", "factor_value")
    )
    return factors.withColumn("factor_no", col("factor_no") + 1)
