"""Shared helpers that load query inputs from a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.jobs.preparation import prepare
from earshot.models.factors import FactorModel
from earshot.operators.dictionary import build_recording_dictionary
from earshot.operators.ratings import count_listens, select_split, split_ratings
from earshot.operators.skew import join_skew_aware
from earshot.operators.splits import in_split
from earshot.session import run_concurrently
from earshot.sources import schemas
from earshot.sources.scratch import COMPRESSION, materialize, new_scratch_path
from earshot.sources.tables import HISTORY, TEST, DataFolder

# Required length of a factor vector in the imported model.
IMPORTED_FACTORS = 16


def load_train_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return materialized listen counts for the train split."""
    ratings = split_ratings(DataFolder(spark, data_dir).history())
    return materialize(select_split(ratings, "train"), compression=COMPRESSION)


def history_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return materialized listen counts for train and val, labeled by ``split_name``."""
    return materialize(split_ratings(DataFolder(spark, data_dir).history()))


def load_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return materialized listen counts for the test log."""
    return materialize(count_listens(DataFolder(spark, data_dir).test()))


def load_all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return materialized listen counts for train, val and test, labeled by ``split_name``."""
    data = DataFolder(spark, data_dir)
    return materialize(
        split_ratings(data.history(), data.test()), compression=COMPRESSION
    )


def build_full_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an integer ID to every recording in the history and the test log."""
    data = DataFolder(spark, data_dir)
    return build_recording_dictionary(data.history(), data.test())


def load_ratings_and_dictionary(
    spark: SparkSession, data_dir: str, *split_names: str
) -> list[DataFrame]:
    """Compute listen counts for the given splits and the full recording dictionary concurrently."""
    data = DataFolder(spark, data_dir)
    history, test = data.history(), data.test()
    ratings = split_ratings(history, test if "test" in split_names else None)
    selected_ratings = ratings.filter(in_split(*split_names))
    return run_concurrently(
        spark,
        [
            lambda: materialize(selected_ratings),
            lambda: build_recording_dictionary(history, test),
        ],
    )


def imported_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the imported factor model from the data folder, keeping only valid vectors."""
    data = DataFolder(spark, data_dir)
    return FactorModel.from_vectors(
        data.user_vectors(), data.recording_vectors(), IMPORTED_FACTORS
    )


def load_purchase_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order lines in the listen log schema, mapping customers to users and parts to recordings."""
    data = DataFolder(spark, data_dir)
    orders = data.read("orders", schemas.ORDERS).toDF("order_key", "user_id", "ts")
    order_lines = data.read("lineitem", schemas.ORDER_LINES).toDF("order_key", "part")
    recording_msid = col("part").cast("string").alias("recording_msid")
    return join_skew_aware(order_lines, orders, "order_key").select(
        "user_id", recording_msid, "ts"
    )


def write_prepared_splits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> str:
    """Split the data folder's logs, write the splits and return the output directory."""
    data = DataFolder(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "splits")
    prepare(spark, data.path(HISTORY), data.path(TEST), output_dir)
    return output_dir
