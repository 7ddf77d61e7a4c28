"""Size limits that control how work is partitioned into tasks. Each is a Spark config option.

These limits never cause rows to be dropped and do not affect the results of exact computations.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A positive integer limit that can be overridden in the Spark session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, got {value}")
        return value


# Keys with more rows than this are treated as skewed and split across multiple tasks.
HEAVY_KEY_ROWS = ConfigLimit("spark.earshot.heavyKeyRows", 100_000)

# Approximate input size that each NumPy task holds in memory during model training.
BLOCK_BYTES = ConfigLimit("spark.earshot.blockBytes", 256 * 2**20)

# Number of users, and of recordings, scored against each other in one retrieval task.
TILE_ROWS = ConfigLimit("spark.earshot.tileRows", 32_768)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
