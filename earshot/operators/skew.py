"""Skew-aware joins and row expansion that keep partitions balanced when one key dominates."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from earshot.functions.hashing import hash_bucket
from earshot.limits import HEAVY_KEY_ROWS, shuffle_partitions

# A key is skewed only if its row count exceeds this fraction of an average shuffle partition.
SKEW_THRESHOLD_RATIO = 0.5

# Allowed numbers of salt buckets for a skewed key.
SALT_BUCKET_COUNTS = (16, 128, 1024, 8192, 65_536)

# Maximum Bloom filter size in 64-bit words. Exceeding its capacity only raises the false positive rate.
MAX_BLOOM_FILTER_WORDS = 2**21


def find_skewed_keys(df: DataFrame, key: str, at_least: int | None = None) -> dict:
    """Map each skewed value of ``key``, including null, to its row count.

    A value is skewed if its row count exceeds both ``at_least`` (by default the session's limit) and half
    an average shuffle partition. The result thus has fewer than two keys per partition at any table size.
    """
    spark = df.sparkSession
    key_counts = df.groupBy(key).count()
    threshold = key_counts.agg(
        F.sum("count") * (SKEW_THRESHOLD_RATIO / shuffle_partitions(spark))
    ).scalar()
    return dict(
        key_counts.filter(
            col("count")
            > greatest(threshold, lit(at_least or HEAVY_KEY_ROWS.of(spark)))
        ).collect()
    )


def isin_null_safe(key: str, values: Collection) -> Column:
    """Test membership, treating null as an ordinary value. The result is never null."""
    in_values = col(key).isin([value for value in values if value is not None])
    return (
        col(key).isNull() | in_values
        if None in values
        else col(key).isNotNull() & in_values
    )


def get_salt_bucket_counts(
    df: DataFrame, *columns: str, at_least: int | None = None
) -> Column | None:
    """Return an expression for the number of salt buckets each key in ``columns`` needs, or None if no key is skewed."""
    key_hash = xxhash64(*columns)
    row_limit = at_least or HEAVY_KEY_ROWS.of(df.sparkSession)
    hashes_by_bucket_count = defaultdict(list)
    for hash_value, n_rows in find_skewed_keys(
        df.select(key_hash.alias("key")), "key", row_limit
    ).items():
        sufficient_counts = (
            n_buckets
            for n_buckets in SALT_BUCKET_COUNTS
            if n_buckets * row_limit >= n_rows
        )
        hashes_by_bucket_count[next(sufficient_counts, SALT_BUCKET_COUNTS[-1])].append(
            hash_value
        )
    cases = [
        when(key_hash.isin(hashes), n_buckets)
        for n_buckets, hashes in hashes_by_bucket_count.items()
    ]
    return coalesce(*cases, lit(1)) if cases else None


def join_skew_aware(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a dimension table with few rows per key, as an inner, left, semi or anti join.

    A dimension under the session's broadcast threshold is left for Spark to broadcast. Otherwise skewed keys
    are salted: their fact rows are hashed into buckets, and their dimension rows are replicated to each bucket.
    ``skew_of`` is a cheaper DataFrame to use for skew detection when ``facts`` is expensive to compute.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    skew_source = facts if skew_of is None else skew_of
    n_salts = (
        None
        if _fits_broadcast(dimension)
        else get_salt_bucket_counts(
            skew_source, *(key for key in join_keys if key in skew_source.columns)
        )
    )
    if n_salts is not None:
        # Join keys need the same types on both sides to produce the same hash.
        dimension = dimension.withColumns(
            {key: col(key).try_cast(facts.schema[key].dataType) for key in join_keys}
        )
        dimension = dimension.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        # The input partition ID spreads out identical rows and, unlike a random salt, is stable across retries.
        facts = facts.withColumn(
            "_salt", hash_bucket(n_salts, *facts.columns, spark_partition_id())
        )
        join_keys.append("_salt")
    return (
        join_null_safe(facts, dimension, join_keys, how)
        if null_safe
        else facts.join(dimension, join_keys, how)
    ).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's join key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for the stored ``keys`` and definite non-matches.

    Matching is null-safe and uses a broadcast Bloom filter of bounded size, so joining the possible matches
    shuffles few extra rows. The filter is skipped if ``keys`` is itself small enough to broadcast.
    """
    if _fits_broadcast(keys):
        return df, df.filter(lit(False))
    n_words = min(MAX_BLOOM_FILTER_WORDS, keys.count() // 4 + 1)
    common_schema = df.select(*on).union(keys.select(*on)).schema
    key_hash = xxhash64(
        *[col(field.name).cast(field.dataType) for field in common_schema]
    )
    word_index = pmod(shiftright(key_hash, 18), lit(n_words))
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", expr("1L"), offset) for offset in bit_offsets),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    return probed.filter(may_match).select(*df.columns), probed.filter(
        ~may_match
    ).select(*df.columns)


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows missing from the much larger ``existing`` table (a null-safe anti join).

    ``incoming`` must be unique on the ``on`` columns. If it is small enough to broadcast, it filters ``existing``
    without a shuffle. Otherwise it is unioned with its possible matches and aggregated once, so duplicate
    existing rows are combined before the shuffle.
    """
    if _fits_broadcast(incoming):
        matched_keys = join_null_safe(
            existing.select(*on), incoming, on, "left_semi"
        ).distinct()
        return join_null_safe(incoming, matched_keys, on, "left_anti")
    candidates, _ = split_by_bloom_filter(existing.select(*on), incoming, on)
    combined = incoming.unionByName(
        candidates.select(*on, lit(True).alias("_seen")), allowMissingColumns=True
    )
    merged = combined.groupBy(*on).agg(
        *[F.max(name).alias(name) for name in combined.columns if name not in on]
    )
    return merged.filter(isnull("_seen")).select(*incoming.columns)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, distributing large counts across tasks in chunks."""
    chunk_size = HEAVY_KEY_ROWS.of(df.sparkSession)
    chunk_starts = sequence(lit(1), col(count_col), lit(chunk_size))
    chunks = df.filter(col(count_col) > 0).withColumn("_start", explode(chunk_starts))
    copy_indices = sequence(
        "_start", least(col(count_col), col("_start") + (chunk_size - 1))
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn("_copy", explode(copy_indices)).drop(
        count_col, "_start", "_copy"
    )


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
