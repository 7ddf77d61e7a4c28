"""Per-user ranking metrics as column expressions.

The metrics operate on ``hits``: the sorted, 1-based positions of relevant recordings in the user's
recommendation list. Its size is bounded by the list length, regardless of the user's history size.
The definitions match Spark's ``RankingEvaluator``.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_position,
    avg,
    coalesce,
    least,
    lit,
    log2,
    size,
    sqrt,
    transform,
    try_divide,
)

from earshot.functions.vectors import constant_array


def hit_positions(predicted: Column, relevant: Column) -> Column:
    """Return the positions of relevant recordings in ``predicted``, ignoring nulls and repeat occurrences."""
    matched_items = array_compact(array_intersect(predicted, relevant))
    return coalesce_hits(
        transform(
            matched_items, lambda item: array_position(predicted, item).cast("int")
        )
    )


def coalesce_hits(hits: Column) -> Column:
    """Replace a null hits array with an empty array."""
    return coalesce(hits, array().cast("array<int>"))


def average_precision(hits: Column, n_relevant: Column) -> Column:
    """Sum the precision at each hit and divide by the number of relevant recordings, recommended or not."""
    return _safe_divide(
        _array_sum(transform(hits, lambda position, index: (index + 1) / position)),
        n_relevant,
    )


def ndcg(hits: Column, n_relevant: Column, k: int) -> Column:
    """Compute NDCG@k: the discounted cumulative gain (DCG) of the top ``k`` divided by the ideal DCG."""
    dcg = _array_sum(
        transform(_hits_at_k(hits, k), lambda position: 1 / log2(position + 1))
    )
    return _safe_divide(dcg, ideal_dcg(n_relevant, k))


def ideal_dcg(n_hits: Column, k: int) -> Column:
    """Compute DCG@k for an ideal ranking with all ``n_hits`` hits at the top."""
    cumulative_gains = accumulate(
        (1 / math.log2(position + 1) for position in range(1, k + 1)), initial=0.0
    )
    return constant_array(cumulative_gains, "double")[least(n_hits, lit(k)).cast("int")]


def precision(hits: Column, k: int) -> Column:
    """Compute precision@k. The denominator is ``k`` even if the list has fewer than ``k`` items."""
    return size(_hits_at_k(hits, k)) / k


def recall(hits: Column, n_relevant: Column, k: int) -> Column:
    """Compute recall@k: the fraction of relevant recordings that appear in the top ``k``."""
    return _safe_divide(size(_hits_at_k(hits, k)), n_relevant)


def root_mean_square(error: Column) -> Column:
    """Aggregate errors into their root mean square, ignoring nulls."""
    return sqrt(avg(F.pow(error, 2)))


def _hits_at_k(hits: Column, k: int) -> Column:
    return F.filter(hits, lambda position: position <= k)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
