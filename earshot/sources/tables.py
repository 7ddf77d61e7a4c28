"""Schema-validated Parquet reads and the standard data directory layout."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.session import run_concurrently
from earshot.sources import files, schemas
from earshot.sources.scratch import write_table

HISTORY = "interactions_train"
SMALL_HISTORY = "interactions_train_small"
TEST = "interactions_test"
FEED = "interactions_feed"


def read_table(
    spark: SparkSession, path: str, schema: StructType = schemas.LOG
) -> DataFrame:
    """Read the columns of ``schema`` from Parquet, validating their presence and types."""
    return schemas.enforce_schema(spark.read.parquet(path), schema, path)


@dataclass(frozen=True)
class DataFolder:
    """A directory that stores each table as ``<name>.parquet``, either a single file or a directory of files."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return files.join(self.root, f"{name}.parquet")

    def read(self, name: str, schema: StructType = schemas.LOG) -> DataFrame:
        """Read a table, using the listening log schema by default."""
        return read_table(self.spark, self.path(name), schema)

    def require_absent(self, *names: str) -> None:
        """Raise ``FileExistsError`` if any of the named tables exists."""
        files.require_absent(self.spark, *map(self.path, names))

    def write(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write the named tables concurrently and read them back. Fail before writing if any already exists."""
        self.require_absent(*tables)
        write_actions = [
            partial(write_table, df, self.path(name)) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, write_actions)))

    def history(self) -> DataFrame:
        """Read the full, unsplit listening history."""
        return self.read(HISTORY)

    def small_history(self) -> DataFrame:
        """Read the history of a subset of users, for quick audits."""
        return self.read(SMALL_HISTORY)

    def test(self) -> DataFrame:
        """Read the separately supplied held-out test log."""
        return self.read(TEST)

    def feed(self) -> DataFrame:
        """Read the listens received after the history cutoff, with their arrival timestamps."""
        return self.read(FEED, schemas.FEED)

    def user_vectors(self) -> DataFrame:
        """Read the user factors of an imported model, including invalid vectors."""
        return self.read("user_vectors", schemas.USER_VECTORS)

    def recording_vectors(self) -> DataFrame:
        """Read the recording factors of an imported model, including invalid vectors."""
        return self.read("recording_vectors", schemas.RECORDING_VECTORS)

    def candidate_lists(self) -> DataFrame:
        """Read the ranked lists submitted by external recommenders."""
        return self.read("candidate_lists", schemas.CANDIDATE_LISTS)
