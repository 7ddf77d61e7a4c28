"""Tests for ranking and error metrics, checked against worked examples and Spark ML evaluators."""

import random

import pytest
from pyspark.ml.evaluation import RankingEvaluator, RegressionEvaluator
from pyspark.sql.functions import col, explode, posexplode, size

from earshot.functions import metrics
from earshot.operators import list_pairs
from earshot.operators.evaluation import (
    ALL_METRICS,
    match_lists,
    compute_error_metrics,
    summarize,
)
from tests.helpers import make_df

PAIRS_SCHEMA = "user_id long, pred_music array<double>, true_music array<double>"

# Each case is (predicted list, relevant set, average precision, NDCG@3, precision@3).
WORKED_EXAMPLES = [
    ([1, 2, 3], [1, 2, 3], 1, 1, 1),
    ([1, 2, 3, 4, 5], [2, 5, 9], 0.3, 0.296082, 1 / 3),
    ([1], [1, 2, 3, 4], 0.25, 0.469279, 1 / 3),
    ([7, 8], [1], 0, 0, 0),
    ([], [1], 0, 0, 0),
    ([1, 2], [], 0, 0, 0),
    (None, [1], 0, 0, 0),
    ([None, 1, 1], [1], 0.5, 0.630930, 1 / 3),
]


def test_ranking_metrics_match_worked_examples(spark):
    pairs = make_df(
        spark,
        [(user, *case[:2]) for user, case in enumerate(WORKED_EXAMPLES)],
        PAIRS_SCHEMA,
    )
    hits = metrics.hit_positions(col("pred_music"), col("true_music"))
    n_relevant = size("true_music")
    metric_cols = (
        metrics.average_precision(hits, n_relevant),
        metrics.ndcg(hits, n_relevant, 3),
        metrics.precision(hits, 3),
    )
    for user, *actual in pairs.select("user_id", *metric_cols).collect():
        assert actual == pytest.approx(WORKED_EXAMPLES[user][2:], abs=1e-6)


def test_array_and_row_based_metrics_match_ranking_evaluator(spark):
    rng = random.Random(3)
    rows = [
        (
            user,
            rng.sample(range(200), rng.randint(0, 150)),
            rng.sample(range(200), rng.randint(1, 60)),
        )
        for user in range(120)
    ]
    pairs = make_df(spark, rows, PAIRS_SCHEMA)
    expected = [
        RankingEvaluator(
            predictionCol="pred_music", labelCol="true_music", metricName=name, k=k
        ).evaluate(pairs)
        for name, k in (
            ("meanAveragePrecision", 10),
            ("ndcgAtK", 10),
            ("precisionAtK", 100),
        )
    ]

    array_metrics = (
        list_pairs.mean_average_precision,
        list_pairs.mean_ndcg,
        list_pairs.mean_precision,
    )
    assert [metric(pairs).first()[0] for metric in array_metrics] == pytest.approx(
        expected, rel=1e-12
    )

    predictions = pairs.select(
        "user_id", posexplode("pred_music").alias("index", "recording_intid")
    )
    relevant = pairs.select("user_id", explode("true_music").alias("recording_intid"))
    results = match_lists(
        predictions.withColumn("list_pos", col("index") + 1), relevant
    )
    assert list(summarize(results, names=ALL_METRICS).first()) == pytest.approx(
        [120, *expected], rel=1e-12
    )


def test_rmse_matches_regression_evaluator(spark):
    scored = make_df(
        spark, [(3, 0.5), (4, -1.0), (50, None)], "listen_count long, score double"
    )
    expected = RegressionEvaluator(
        predictionCol="score", labelCol="listen_count"
    ).evaluate(scored.dropna())
    assert list(compute_error_metrics(scored).first()) == pytest.approx(
        [2, 1, expected, 12.5**0.5]
    )
