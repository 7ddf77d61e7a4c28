"""Queries that derive ID mappings, user-recording pairs and implicit ratings from listens."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import dictionary, ratings
from earshot.operators.ordering import top_k_by_play_count
from earshot.plans.inputs import build_full_dictionary, load_ratings_and_dictionary
from earshot.sources.scratch import materialize, new_scratch_path
from earshot.sources.tables import DataFolder


def item_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct recordings in the history and the test log."""
    data = DataFolder(spark, data_dir)
    return dictionary.build_catalog(data.history(), data.test())


def item_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based IDs, in key order, to the recordings in the history and the test log."""
    return build_full_dictionary(spark, data_dir)


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based indices to the users in the train split."""
    counts = ratings.split_ratings(DataFolder(spark, data_dir).history())
    return dictionary.build_user_dictionary(ratings.select_split(counts, "train"))


def encode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the integer recording ID to every listen in the history."""
    return dictionary.encode_recordings(
        DataFolder(spark, data_dir).history(), build_full_dictionary(spark, data_dir)
    )


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test log's distinct user-recording pairs, used as ground truth for evaluation."""
    return ratings.get_distinct_pairs(
        ratings.filter_identified_listens(DataFolder(spark, data_dir).test())
    )


def pair_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of user and integer recording ID across all splits, including nulls."""
    data = DataFolder(spark, data_dir)
    pairs = materialize(ratings.get_distinct_pairs(data.history(), data.test()))
    return dictionary.encode_recordings(
        pairs, dictionary.build_recording_dictionary(pairs)
    ).drop("recording_msid")


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens per user and recording over the full history."""
    return ratings.count_listens(DataFolder(spark, data_dir).history())


def listen_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each split's encoded listen counts (the input to all factor models) and the recording dictionary."""
    counts, recording_map = load_ratings_and_dictionary(
        spark, data_dir, "train", "val", "test"
    )
    encoded = ratings.encode_ratings(counts, recording_map)
    output_folder = DataFolder(spark, output or new_scratch_path(spark, "ratings"))
    return output_folder.write(ratings=encoded, recording_map=recording_map)["ratings"]


def interaction_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sparse matrix of train listen counts, with its shape and the user and recording index mappings."""
    matrix = ratings.build_matrix(
        *load_ratings_and_dictionary(spark, data_dir, "train")
    )
    output_folder = DataFolder(spark, output or new_scratch_path(spark, "matrix"))
    return output_folder.write(
        cells=matrix.with_shape(),
        user_map=matrix.users,
        recording_map=matrix.recordings,
    )["cells"]


def user_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 100 most played recordings in the full history, including ties."""
    return top_k_by_play_count(materialize(interaction_counts(spark, data_dir)))


def user_top_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 100 most played recordings per held-out split (val and test), including ties."""
    data = DataFolder(spark, data_dir)
    held_out_ratings = materialize(
        ratings.held_out(ratings.split_ratings(data.history(), data.test()))
    )
    return top_k_by_play_count(held_out_ratings, by=["split_name"])
