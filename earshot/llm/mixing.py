"""Mix possibly overlapping sources according to target weights.

Token counts are aggregated by *pattern*, the combination of sources a document belongs to. A min-cost flow
allocates each pattern's tokens to its sources. A pattern's documents are ordered by a seeded hash, and its
sources are assigned consecutive ranges of that order, wrapping around for each additional epoch. Only the
range boundary keys are computed, so the text is never shuffled and no source is sorted.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sort_array,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from earshot.llm.expressions import temp_column_name, word_count
from earshot.llm.flow import (
    SourceCombination,
    Source,
    compute_capped_targets,
    allocate_tokens,
)
from earshot.llm.frames import create_local_dataframe
from earshot.llm.splitters import SplitTarget, find_splitters, make_sort_key
from earshot.sources.scratch import materialize, release

Weights = Mapping[Source, float]

# The flow is solved in memory. Exceeding this limit raises an error rather than dropping patterns.
MAX_PATTERNS = 100_000


@dataclass(frozen=True)
class MixResult:
    """Annotated documents and a per-source summary of the mix.

    ``documents`` has the added columns ``size`` and ``drawn_for``, which lists the source of each sampled copy.
    ``sources`` is a small DataFrame of ``source``, ``source_size``, ``target`` and ``routed``. ``routed`` falls
    below the target only when sources compete for the same documents.
    """

    documents: DataFrame
    sources: DataFrame

    def copies(self) -> DataFrame:
        """Return the mixed corpus with one row per sampled copy, exploding ``drawn_for`` to a single source."""
        return self.documents.withColumn("drawn_for", explode("drawn_for"))


def mix_sources(
    documents: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    budget: float = 1.0,
    max_repeats: int = 2,
    sources: str = "source",
    size: Column | None = None,
    seed: int = 42,
) -> MixResult:
    """Sample ``budget`` times the corpus's tokens by source weight, using each document at most ``max_repeats`` times.

    The ``sources`` column holds a source name or an array of names. ``weights`` may be a callable that
    receives all names, sorted by code point with null last. ``size`` is a document's token count and defaults
    to its word count. Each source's sample from a pattern matches its allocation to within one document,
    and is deterministic given the rows and the seed.

    Null is treated as a regular source, and sources without a weight get no tokens. Documents with no tokens
    (null or empty text) or an empty source array are never sampled. Ids may be null or duplicated: rows are
    sampled as a unit only if their sources, id and text all match. Empty input returns empty DataFrames.
    """
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            f"budget must not be negative and max_repeats must be positive, got {budget}, {max_repeats}"
        )
    pattern = _source_combination(documents, sources)
    pattern_id = xxhash64(to_json(pattern))
    sort_key = make_sort_key(pattern_id, xxhash64(lit(seed), "doc_id", "text"))
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    keyed_df = materialize(
        documents.select(pattern_id, pattern, sort_key, size).toDF(
            "id", "pattern", "key", "weight"
        )
    )

    ids, token_counts = _count_tokens_by_combination(keyed_df)
    source_sizes = Counter()
    for pattern_sources, n_tokens in token_counts.items():
        source_sizes.update(dict.fromkeys(pattern_sources, n_tokens))
    source_names = sorted(source_sizes, key=lambda name: (name is None, name or ""))
    weights = weights(source_names) if callable(weights) else weights
    targets = compute_capped_targets(
        source_sizes, weights, budget * sum(token_counts.values()), max_repeats
    )
    allocations = allocate_tokens(
        token_counts,
        {name: round(target) for name, target in targets.items()},
        max_repeats,
    )
    ranges_df = _find_source_key_ranges(keyed_df, ids, token_counts, allocations)
    release(keyed_df)

    pattern_id_col = temp_column_name("pattern")
    key_col = temp_column_name("key")
    ranges_col = temp_column_name("stretches")
    annotated_df = documents.withColumns(
        {"size": size, pattern_id_col: pattern_id, key_col: sort_key}
    )
    annotated_df = annotated_df.join(
        broadcast(ranges_df.toDF(pattern_id_col, ranges_col)), pattern_id_col, "left"
    )
    matching_ranges = F.filter(
        ranges_col,
        lambda span: (span["first"] <= col(key_col)) & (col(key_col) < span["beyond"]),
    )
    drawn_for = coalesce(when(col("size") > 0, matching_ranges["source"]), array())

    allocated_tokens = Counter()
    for allocation in allocations.values():
        allocated_tokens.update(allocation)
    summary_rows = [
        (name, source_sizes[name], targets[name], allocated_tokens[name])
        for name in source_names
    ]
    return MixResult(
        annotated_df.withColumn("drawn_for", drawn_for).drop(
            pattern_id_col, key_col, ranges_col
        ),
        create_local_dataframe(
            documents.sparkSession,
            summary_rows,
            "source string, source_size long, target double, routed long",
        ),
    )


def _source_combination(documents: DataFrame, sources: str) -> Column:
    if not isinstance(documents.schema[sources].dataType, ArrayType):
        return array(col(sources).cast("string"))
    source_names = coalesce(col(sources).cast("array<string>"), array(lit(None)))
    return sort_array(array_distinct(source_names))


def _count_tokens_by_combination(
    keyed_df: DataFrame,
) -> tuple[dict[SourceCombination, int], dict[SourceCombination, int]]:
    """Return mappings from pattern to id and from pattern to token count, both in sort key order."""
    rows = (
        keyed_df.groupBy("id", "pattern")
        .agg(F.sum("weight").alias("supply"))
        .limit(MAX_PATTERNS + 1)
        .collect()
    )
    if len(rows) > MAX_PATTERNS:
        raise ValueError(
            f"the documents have more than {MAX_PATTERNS} different sets of sources"
        )
    rows.sort(key=lambda row: row.id % 2**64)
    return {tuple(row.pattern): row.id for row in rows}, {
        tuple(row.pattern): row.supply for row in rows
    }


def _find_source_key_ranges(
    keyed_df: DataFrame,
    ids: Mapping[SourceCombination, int],
    token_counts: Mapping[SourceCombination, int],
    allocations: Mapping[SourceCombination, Mapping],
) -> DataFrame:
    """Return one row per pattern ``id`` with the sort key ranges assigned to its sources."""
    token_ranges, offset = {}, 0
    for pattern, n_tokens in token_counts.items():
        token_ranges[pattern] = [
            (name, offset + start, offset + end)
            for name, start, end in _assign_token_ranges(allocations[pattern], n_tokens)
        ]
        offset += n_tokens
    boundaries = sorted(
        {
            boundary
            for ranges in token_ranges.values()
            for _, *endpoints in ranges
            for boundary in endpoints
        }
    )
    splitters = find_splitters(
        keyed_df.filter(col("weight") > 0),
        [SplitTarget(boundary) for boundary in boundaries],
    )
    key_by_boundary = {
        boundary: splitter.key for boundary, splitter in zip(boundaries, splitters)
    }
    rows = [
        (
            ids[pattern],
            [
                (name, key_by_boundary[start], key_by_boundary[end])
                for name, start, end in ranges
            ],
        )
        for pattern, ranges in token_ranges.items()
    ]
    schema = "id long, stretches array<struct<source: string, first: string, beyond: string>>"
    return create_local_dataframe(keyed_df.sparkSession, rows, schema)


def _assign_token_ranges(
    allocation: Mapping[Source, int], n_tokens: int
) -> Iterator[tuple[Source, int, int]]:
    """Assign consecutive ranges of a pattern's tokens to its sources, wrapping around after each epoch."""
    start = 0
    for source, remaining in allocation.items():
        while remaining:
            end = min(n_tokens, start + remaining)
            yield source, start, end
            remaining = remaining - (end - start)
            start = end % n_tokens
