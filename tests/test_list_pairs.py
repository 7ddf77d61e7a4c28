"""Tests that array exports are compatible with external tools, even when the data is skewed by user."""

import pytest
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, flatten, size, sort_array, transform

from earshot.limits import HEAVY_KEY_ROWS
from earshot.operators.evaluation import match_lists, summarize
from earshot.operators.list_pairs import join_user_lists_chunked
from earshot.operators.submissions import get_latest_lists
from earshot.plans import list_pairs, list_pairs_sql
from earshot.plans.popularity import popular_items
from earshot.plans.ratings import distinct_pairs
from earshot.sources.tables import DataFolder
from tests.helpers import assert_same_table, run_sql


def test_ranking_evaluator_on_export_matches_row_based_metrics(strained, awkward_dir):
    recommendations = popular_items(strained, awkward_dir)
    relevant = distinct_pairs(strained, awkward_dir)
    expected = summarize(match_lists(recommendations, relevant)).first()
    array_cols = [
        transform(name, lambda key: F.hash(key).cast("double"))
        for name in ("pred_music", "true_music")
    ]
    pairs = (
        list_pairs.pair_global_list(strained, awkward_dir)
        .select(*array_cols)
        .toDF("prediction", "label")
    )
    actual = [
        RankingEvaluator(metricName=name).evaluate(pairs)
        for name in ("meanAveragePrecision", "ndcgAtK")
    ]
    assert [pairs.count(), *actual] == pytest.approx(list(expected))


def test_chunks_are_bounded_and_merge_into_complete_sets(strained, awkward_dir):
    data = DataFolder(strained, awkward_dir)
    chunks = join_user_lists_chunked(
        get_latest_lists(data.candidate_lists()), data.test()
    )
    assert chunks.filter(size("true_music") > HEAVY_KEY_ROWS.of(strained)).isEmpty()
    merged_col = sort_array(flatten(collect_list("true_music"))).alias("true_music")
    merged_df = chunks.groupBy(*chunks.drop("piece", "true_music").columns).agg(
        merged_col
    )
    assert_same_table(
        merged_df.toArrow(), run_sql(awkward_dir, list_pairs_sql.PAIR_USER_LISTS)
    )
