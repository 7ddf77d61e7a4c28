"""Queries that export recommendations and ground truth as arrays for external evaluation tools."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import list_pairs
from earshot.operators.dictionary import encode_recordings
from earshot.operators.ordering import top_k_by_score
from earshot.operators.popularity import build_popular_lists
from earshot.operators.ratings import (
    count_listens,
    get_distinct_pairs,
    filter_identified_listens,
    select_split,
)
from earshot.operators.submissions import get_latest_lists
from earshot.plans.inputs import (
    load_test_ratings,
    imported_model,
    load_ratings_and_dictionary,
)
from earshot.sources.scratch import new_scratch_path
from earshot.sources.tables import DataFolder


def relevant_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct recordings that each user played in the test log."""
    return list_pairs.collect_relevant_sets(
        get_distinct_pairs(
            filter_identified_listens(DataFolder(spark, data_dir).test())
        )
    )


def ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's top 100 test recordings in descending order of the imported model's score."""
    scored = imported_model(spark, data_dir).score(load_test_ratings(spark, data_dir))
    return list_pairs.collect_ranked_lists(top_k_by_score(scored))


def pair_global_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the full history's popularity list with each user's ground truth from the test log."""
    popular_list = build_popular_lists(
        count_listens(DataFolder(spark, data_dir).history())
    )
    return list_pairs.join_shared_list(relevant_sets(spark, data_dir), popular_list)


def pair_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each recommender's latest list per user with that user's ground truth from the test log."""
    data = DataFolder(spark, data_dir)
    return list_pairs.join_user_lists(
        get_latest_lists(data.candidate_lists()), data.test()
    )


def evaluation_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pair the train popularity list with each user's val recordings, and write the encoded pairs and dictionary."""
    ratings, dictionary = load_ratings_and_dictionary(spark, data_dir, "train", "val")
    popular_list = build_popular_lists(select_split(ratings, "train")).join(
        dictionary, "recording_msid"
    )
    ground_truth = list_pairs.collect_relevant_sets(
        encode_recordings(select_split(ratings, "val"), dictionary)
    )
    pairs = list_pairs.join_shared_list(ground_truth, popular_list)
    return DataFolder(spark, output or new_scratch_path(spark, "pairs")).write(
        pairs=pairs, recording_map=dictionary
    )["pairs"]
