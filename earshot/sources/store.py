"""A Parquet table store with atomic commits, so that jobs can append, rerun and resume safely.

Each named commit is written to its own directory and becomes visible only once its marker file exists::

    root/00000002.<attempt>.<name>/ratings.changes/*.parquet
    root/00000002.<attempt>.<name>/_COMMITTED

Nothing is renamed, overwritten or deleted, so commits are atomic on object stores too. An interrupted
job leaves an uncommitted directory, which readers ignore. Only one application may write to a store
at a time. Its threads may commit concurrently, provided that they modify different tables.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from earshot.operators.skew import join_skew_aware, split_by_bloom_filter
from earshot.sources import files
from earshot.sources.scratch import COMPRESSION, write_table

MARKER = "_COMMITTED"
SLICE = "slice"

# Compaction rewrites a table as a full snapshot once it has this many parts.
MAX_PARTS = 16


@dataclass(frozen=True)
class Store:
    """Named Parquet tables under ``root`` that are updated together through atomic commits."""

    spark: SparkSession
    root: str

    def commits(self) -> list[str]:
        """Return the names of the completed commits, oldest first."""
        return [commit_dir.split(".", 2)[2] for commit_dir in self._finished()]

    def has(self, name: str) -> bool:
        """Return whether the named commit has completed."""
        return name in self.commits()

    @contextmanager
    def commit(self, name: str) -> Iterator["Commit"]:
        """Group writes atomically: all become visible when the block exits, or none if it fails."""
        if not re.fullmatch(r"[\w.+=-]+", name):
            raise ValueError(
                f"commit name {name!r} may hold only letters, digits and _ . + = -"
            )
        version = (
            max(
                (int(commit_dir.partition(".")[0]) for commit_dir in self._finished()),
                default=0,
            )
            + 1
        )
        commit_dir = f"{version:08d}.{uuid.uuid4().hex[:12]}.{name}"
        yield Commit(self, commit_dir)
        files.touch(self.spark, files.join(self.root, commit_dir, MARKER))

    def parts(self, table: str, pending: Iterable[str] = ()) -> list[str]:
        """List the directories that make up a table: its latest snapshot and subsequent deltas.

        ``pending`` lists uncommitted directories to include as well.
        """
        return self._parts_in([*self._finished(), *pending], table)

    def superseded(self) -> list[str]:
        """List the table directories that later commits have replaced, so that callers can reclaim the space."""
        commit_dirs = self._finished()
        all_parts = self._written_in(commit_dirs, "*")
        tables = {part.split("/")[1].rpartition(".")[0] for part in all_parts}
        active_paths = {
            part for table in tables for part in self._parts_in(commit_dirs, table)
        }
        partitions = self._slices("*")
        active_paths.update(dict(partitions).values())
        return sorted(
            {
                *(files.join(self.root, part) for part in all_parts),
                *(path for _, path in partitions),
            }
            - active_paths
        )

    def path(self, table: str) -> str:
        """Return the latest snapshot path of an artifact that is always written in full, such as a model."""
        return self._required_parts(table)[0]

    def read(self, table: str, key: Sequence[str] = ()) -> DataFrame:
        """Read a table. If ``key`` is given, keep only the rows from the latest commit that wrote each key."""
        return _read_parts(self.spark, self._required_parts(table), key)

    def summarize(
        self, table: str, key: Sequence[str], per_key: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate a table by ``key``. Each part is aggregated first, so only the aggregates are joined."""
        return _read_parts(self.spark, self._required_parts(table), key, per_key)

    def read_or_empty(
        self, table: str, schema: StructType | str, key: Sequence[str] = ()
    ) -> DataFrame:
        """Read the columns of ``schema`` from a table, or return an empty DataFrame if it does not exist yet."""
        empty_df = self.spark.createDataFrame([], schema).limit(0)
        return (
            self.read(table, key).select(*empty_df.columns)
            if self.parts(table)
            else empty_df
        )

    def read_slices(
        self, table: str, partition_values: Iterable[str], schema: StructType
    ) -> DataFrame:
        """Read the latest version of the given partitions written by ``replace_slices``, pruning all others."""
        latest_paths = dict(self._slices(table))
        partition_names = [
            f"{table}.slices/{SLICE}={value}" for value in partition_values
        ]
        paths = [
            files.escape_glob(latest_paths[name])
            for name in partition_names
            if name in latest_paths
        ]
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _slices(self, table: str) -> list[tuple[str, str]]:
        """List the name and path of every committed partition version, oldest first."""
        commit_dirs = set(self._finished())
        paths = files.glob_paths(self.spark, self.root, f"*/{table}.slices/{SLICE}=*")
        versions = (path.split("/", 1) for path in paths)
        return [
            (name, files.join(self.root, commit, name))
            for commit, name in versions
            if commit in commit_dirs
        ]

    def _finished(self) -> list[str]:
        return [
            marker.split("/")[0]
            for marker in files.glob_paths(self.spark, self.root, f"*/{MARKER}")
        ]

    def _written_in(self, commits: Iterable[str], table: str) -> list[str]:
        commit_dirs = set(commits)
        parts = files.glob_paths(self.spark, self.root, f"*/{table}.{{changes,whole}}")
        return [part for part in parts if part.split("/")[0] in commit_dirs]

    def _parts_in(self, commits: Iterable[str], table: str) -> list[str]:
        parts = self._written_in(commits, table)
        base_index = max(
            (index for index, part in enumerate(parts) if part.endswith(".whole")),
            default=0,
        )
        return [files.join(self.root, part) for part in parts[base_index:]]

    def _required_parts(self, table: str) -> list[str]:
        parts = self.parts(table)
        if not parts:
            raise FileNotFoundError(f"{self.root} holds no finished table {table!r}")
        return parts


@dataclass(frozen=True)
class Commit:
    """The write operations of one atomic commit. Each returns a DataFrame of the rows that it wrote."""

    store: Store
    folder: str

    def path(self, table: str) -> str:
        """Return the path for a new snapshot of ``table`` that the caller writes directly."""
        return files.join(self.store.root, self.folder, f"{table}.whole")

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows``."""
        return write_table(rows, self.path(table), compression=COMPRESSION)

    def replace_slices(
        self, table: str, rows: DataFrame, partition_col: str
    ) -> DataFrame:
        """Replace only the partitions present in ``rows``. ``partition_col`` must be a date or numeric column."""
        path = files.join(self.store.root, self.folder, f"{table}.slices")
        rows.withColumn(SLICE, col(partition_col)).write.mode(
            "errorifexists"
        ).partitionBy(SLICE).parquet(path)
        reader = self.store.spark.read.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(files.escape_glob(path))

    def append(self, table: str, rows: DataFrame, compact: bool = False) -> DataFrame:
        """Append rows to the table. If ``compact`` is set, compact it once it has ``MAX_PARTS`` parts."""
        path = files.join(self.store.root, self.folder, f"{table}.changes")
        written_df = write_table(rows, path, compression=COMPRESSION)
        if compact:
            self._compact(table, key=())
        return written_df

    def upsert(self, table: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert ``rows``, replacing all existing rows with matching keys. Read the table with the same ``key``."""
        written_df = self.append(table, rows)
        self._compact(table, key)
        return written_df

    def read(self, table: str, key: Sequence[str] = ()) -> DataFrame:
        """Read a table that this commit has written to, including the uncommitted writes."""
        return _read_parts(
            self.store.spark, self.store.parts(table, [self.folder]), key
        )

    def _compact(self, table: str, key: Sequence[str]) -> None:
        if len(self.store.parts(table)) >= MAX_PARTS:
            self.replace(table, self.read(table, key))


def _read_parts(
    spark: SparkSession,
    parts: Sequence[str],
    key: Sequence[str],
    per_key: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    paths = [files.escape_glob(part) for part in parts]
    if not key or len(paths) == 1:
        return per_key(spark.read.parquet(*paths))
    reader = spark.read.schema(spark.read.parquet(paths[0]).schema)
    part_dfs = [
        per_key(reader.parquet(path)).withColumn("_part", lit(index))
        for index, path in enumerate(paths)
    ]
    # Only the deltas are aggregated. The large base part is just filtered against their keys.
    deltas_df = reduce(DataFrame.union, part_dfs[1:])
    latest_parts_df = deltas_df.groupBy(*key).agg(F.max("_part").alias("_newest"))
    maybe_changed_df, unchanged_df = split_by_bloom_filter(
        part_dfs[0], deltas_df.select(*key), key
    )
    joined_df = join_skew_aware(
        maybe_changed_df.union(deltas_df), latest_parts_df, key, "left", null_safe=True
    )
    current_df = joined_df.filter(col("_part") == coalesce("_newest", lit(0))).drop(
        "_newest"
    )
    return current_df.union(unchanged_df).drop("_part")
