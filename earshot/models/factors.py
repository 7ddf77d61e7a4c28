"""A factor model stored as user and recording tables, independent of the training algorithm."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, size

from earshot.columns import item_column
from earshot.functions.vectors import dot, is_valid_vector
from earshot.operators.skew import join_skew_aware
from earshot.session import run_concurrently
from earshot.sources import files
from earshot.sources.scratch import COMPRESSION, materialize, release, write_table

SIDES = ("users", "recordings")


@dataclass(frozen=True)
class FactorModel:
    """One ``features`` vector per user and per recording. A pair's score is the dot product of its vectors.

    Fitted models also include ``n_pairs``, the number of training pairs for each vector. If the recordings
    have a ``bias`` column, it is added to the score.
    """

    users: DataFrame
    recordings: DataFrame
    n_factors: int

    @classmethod
    def from_vectors(
        cls, users: DataFrame, recordings: DataFrame, n_factors: int
    ) -> "FactorModel":
        """Build a model from imported vectors, dropping any that do not consist of ``n_factors`` finite values."""
        is_valid = is_valid_vector("features", n_factors)
        return cls(users.filter(is_valid), recordings.filter(is_valid), n_factors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a model written by ``save``."""
        users, recordings = (
            spark.read.parquet(files.escape_glob(files.join(path, side)))
            for side in SIDES
        )
        sample = (
            users.select(size("features")).first()
            or recordings.select(size("features")).first()
        )
        return cls(users, recordings, sample[0] if sample else 0)

    def save(self, path: str) -> "FactorModel":
        """Write both tables to a new directory and return a model backed by the saved files."""
        write = partial(write_table, compression=COMPRESSION)
        writes = [
            partial(write, getattr(self, side), files.join(path, side))
            for side in SIDES
        ]
        return FactorModel(
            *run_concurrently(self.users.sparkSession, writes), self.n_factors
        )

    def materialized(self) -> "FactorModel":
        """Return a model with both tables materialized to scratch storage."""
        writes = [
            partial(materialize, getattr(self, side), compression=COMPRESSION)
            for side in SIDES
        ]
        return FactorModel(
            *run_concurrently(self.users.sparkSession, writes), self.n_factors
        )

    def release(self) -> None:
        """Delete a materialized model's scratch tables. The model must not be read afterwards."""
        release(self.users)
        release(self.recordings)

    @property
    def item(self) -> str:
        """The name of this model's recording ID column."""
        return item_column(self.recordings)

    def for_users(self, df: DataFrame) -> "FactorModel":
        """Filter the model to the users present in ``df``."""
        return replace(
            self,
            users=self.users.join(
                df.select("user_id").distinct(), "user_id", "left_semi"
            ),
        )

    def without_bias(self) -> "FactorModel":
        """Return an equivalent dot-product model by appending the bias to recording vectors and 1 to user vectors."""
        if "bias" not in self.recordings.columns:
            return self
        users = self.users.withColumn("features", concat("features", array(lit(1.0))))
        recordings = self.recordings.withColumn(
            "features", concat("features", array("bias"))
        )
        return FactorModel(
            users.drop("bias"), recordings.drop("bias"), self.n_factors + 1
        )

    def score(
        self, pairs: DataFrame, keep_cold: bool = False, by: Sequence[str] = ()
    ) -> DataFrame:
        """Add a ``score`` column. Cold-start pairs (missing a vector) are dropped, or score null with ``keep_cold``.

        ``by`` lists the columns that identify a model when the tables contain several. Every pair is then
        scored once per model.
        """
        model = self.without_bias()
        how = "left" if keep_cold else "inner"
        users = model.users.select("user_id", *by, col("features").alias("taste"))
        recordings = model.recordings.select(
            self.item, *by, col("features").alias("traits")
        )
        joined = join_skew_aware(
            join_skew_aware(pairs, users, "user_id", how),
            recordings,
            [self.item, *by],
            how,
            skew_of=pairs,
        )
        return joined.select(
            *by, *pairs.columns, dot("taste", "traits", model.n_factors).alias("score")
        )

    def entities(self) -> DataFrame:
        """Union both tables, with a ``side`` column for the entity type and the ID as a string ``entity_key``."""
        users, recordings = (
            table.select(
                lit(side).alias("side"),
                col(key).cast("string").alias("entity_key"),
                "*",
            ).drop(key)
            for side, table, key in (
                ("user", self.users, "user_id"),
                ("recording", self.recordings, self.item),
            )
        )
        return users.unionByName(recordings)
