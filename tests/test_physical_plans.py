"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col

from earshot.functions.vectors import constant_array
from earshot.operators.ordering import top_k_by_score
from earshot.operators.ratings import split_ratings
from earshot.operators.splits import split_in_order
from earshot.sources.tables import DataFolder

# Queries whose naive implementation needs a cross join or an unpartitioned window.
PLAN_CHECK_QUERIES = [
    "prepare_splits",
    "popularity_sweep",
    "recording_popularity",
    "popularity_unheard_lists",
    "popularity_monthly_backtest",
    "evaluation_pairs",
    "list_catalog_coverage",
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("operator", [split_ratings, split_in_order])
def test_split_with_aggregation_or_sort_uses_one_shuffle(spark, sample_dir, operator):
    assert (
        get_physical_plan(operator(DataFolder(spark, sample_dir).history())).count(
            "Exchange"
        )
        == 1
    )


def test_constant_array_parsing_is_constant_folded(spark):
    df = spark.range(3).select(
        constant_array([0.1, 2**-1074, 3], "double")[col("id")].alias("value")
    )
    assert "json" not in get_physical_plan(df).lower()
    assert [row.value for row in df.collect()] == [0.1, 2**-1074, 3]


def test_top_k_applies_partial_limit_before_shuffle(spark):
    scored = spark.range(10_000).selectExpr(
        "id DIV 7 AS user_id", "id AS recording_intid", "-id AS score"
    )
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial",
        get_physical_plan(top_k_by_score(scored)),
    )
