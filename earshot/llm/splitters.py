"""Find the keys that split a weighted table at given cumulative weights, without sorting it.

Implements the splitter search from histogram sort (Kale and Krishnan, ICPP 1993). Each pass computes the
exact weight between probe keys in a single aggregation. Targets within tolerance of a bin edge are resolved,
and the next pass subdivides the bins containing the remaining targets. Only the histogram is collected.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, count, get, lit, lpad, when

from earshot.functions.vectors import constant_array
from earshot.llm.expressions import bind

# A key is a 64-bit group followed by a 64-bit member, in hexadecimal.
MEMBER_BITS = 64
LOWEST_KEY, BEYOND_ALL_KEYS = "0" * 32, "G"

PROBES_PER_PASS = 4096
MIN_PROBES_PER_BIN = 8


class SplitTarget(NamedTuple):
    """A target cumulative weight, its error tolerance, and the tolerance allowed to avoid splitting a group."""

    weight: float
    tolerance: float = 0
    group_tolerance: float = 0


class Splitter(NamedTuple):
    """A boundary key, with the exact total weight and count of the rows with smaller keys."""

    key: str
    weight: int
    rows: int


class _Bin(NamedTuple):
    first: str
    last: str
    weight: int
    rows: int


def make_sort_key(group: Column, member: Column) -> Column:
    """Concatenate two 64-bit integers into a sort key that keeps each group's rows contiguous."""
    return concat(
        *[lpad(F.hex(part), MEMBER_BITS // 4, "0") for part in (group, member)]
    )


def search_sorted(bounds: Sequence[str], key: Column) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = constant_array(bounds, "string")
    steps = constant_array(
        [2**power for power in reversed(range(len(bounds).bit_length()))], "int"
    )

    def binary_search(value: Column) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda n, step: when(
                get(bounds_array, n + step - 1) <= value, n + step
            ).otherwise(n),
        )

    return bind(key, binary_search)


def find_splitters(
    keyed_df: DataFrame, targets: Sequence[SplitTarget]
) -> list[Splitter]:
    """Find a splitter for each target in a materialized table of ``key`` and positive integer ``weight``.

    Rows with equal keys are never separated. If duplicate keys make a tolerance unattainable, the nearest
    splitter is returned. The result does not depend on how the table is partitioned.
    """
    splitters: dict[int, Splitter] = {}
    probes = _generate_probes(LOWEST_KEY, "F" * 32, PROBES_PER_PASS)
    while len(splitters) < len(targets):
        bins = _compute_histogram(keyed_df, sorted(probes))
        if not bins:
            return [Splitter(BEYOND_ALL_KEYS, 0, 0)] * len(targets)
        cum_weights = list(accumulate((bin_.weight for bin_ in bins), initial=0))
        cum_rows = accumulate((bin_.rows for bin_ in bins), initial=0)
        edges = list(
            map(
                Splitter,
                [*(bin_.first for bin_ in bins), BEYOND_ALL_KEYS],
                cum_weights,
                cum_rows,
            )
        )

        bins_to_refine = set()
        for target_idx in set(range(len(targets))) - splitters.keys():
            target = targets[target_idx]
            bin_idx = min(bisect_right(cum_weights, target.weight), len(bins)) - 1
            error, nearest = min(
                (abs(edge.weight - target.weight), edge)
                for edge in edges[bin_idx : bin_idx + 2]
            )
            if _has_converged(target, error, bins[bin_idx]):
                splitters[target_idx] = nearest
            else:
                bins_to_refine.add(bin_idx)

        probes = {edges[bin_idx + 1].key for bin_idx in bins_to_refine}
        for bin_idx in bins_to_refine:
            n_probes = max(MIN_PROBES_PER_BIN, PROBES_PER_PASS // len(bins_to_refine))
            probes |= _generate_probes(
                bins[bin_idx].first, bins[bin_idx].last, n_probes
            )
    return [splitters[target_idx] for target_idx in range(len(targets))]


def _compute_histogram(keyed_df: DataFrame, probes: Sequence[str]) -> list[_Bin]:
    bins = keyed_df.groupBy(search_sorted(probes, col("key")).alias("bin"))
    bin_stats = bins.agg(F.min("key"), F.max("key"), F.sum("weight"), count("*")).drop(
        "bin"
    )
    return sorted(_Bin(*row) for row in bin_stats.collect())


def _has_converged(target: SplitTarget, error: float, bin_: _Bin) -> bool:
    preserves_group = (
        _group_prefix(bin_.first) == _group_prefix(bin_.last)
        and error <= target.group_tolerance
    )
    return error <= target.tolerance or preserves_group or bin_.first == bin_.last


def _generate_probes(first_key: str, last_key: str, n_probes: int) -> set[str]:
    """Generate evenly spaced probes over a key range, aligned to group boundaries unless both keys share a group."""
    shift = 0 if _group_prefix(first_key) == _group_prefix(last_key) else MEMBER_BITS
    low = int(first_key, 16) >> shift
    high = int(last_key, 16) >> shift
    return {
        f"{(low + (high - low) * step // n_probes) << shift:032X}"
        for step in range(n_probes + 1)
    }


def _group_prefix(key: str) -> str:
    return key[: -MEMBER_BITS // 4]
