"""Deterministic hash-based randomness, so that task retries produce the same results."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, sequence, transform, xxhash64


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Distribute rows evenly across buckets ``0 .. n_buckets - 1`` by hashing ``cols``."""
    return pmod(xxhash64(*cols), lit(n_buckets)).cast("int")


def random_vector(key: Column | str, length: int, scale: float, seed: int) -> Column:
    """Generate ``length`` uniform values between ``-scale`` and ``scale``, determined only by the key and seed."""
    indices = sequence(lit(1), lit(length))
    return transform(
        indices, lambda index: xxhash64(key, index, lit(seed)) * (scale / 2**63)
    )
