"""Mine lexicons from labeled documents to cover languages and slang missing from the static word lists."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from earshot.functions.arrow import from_matrix, to_matrix
from earshot.llm.batches import SLICE_BYTES, slices, sorted_distinct, make_text_udf
from earshot.llm.frames import create_local_dataframe
from earshot.llm.minhash import shingle_sets
from earshot.llm.voters import STEM_LENGTHS, split_lowercase_words, extract_stems

# Number of MinHash values per text. Texts that match on any of them count as one example.
NUM_MINHASHES = 4

# Per-term minimums: toxic texts, occurrences in toxic texts, and the fraction of all occurrences that are toxic.
# Within a text, a word counts at most once, and a stem counts once per distinct word that starts with it.
MIN_TEXTS, MIN_USES, MIN_PRECISION = 2, 4, 0.7

TERM_COUNTS_SCHEMA = "term string, texts long, toxic long, clean long"


def mine_lexicons(
    documents: DataFrame, labels: DataFrame, max_entries: int
) -> dict[str, tuple[str, ...]]:
    """Find the words and stems that predict ``label`` 1, given a materialized, bounded DataFrame of labels.

    Returns up to ``max_entries`` terms with the strongest evidence. Exact and near duplicates count once,
    since a heavily duplicated toxic text would otherwise make all its words look toxic.
    """
    examples = documents.select("doc_id", "text").join(broadcast(labels), "doc_id")
    deduplicated_ids = _deduplicate_by_minhash(examples)
    examples = examples.join(broadcast(deduplicated_ids), "doc_id", "left_semi")
    # Scale the threshold with sample size: larger samples have more terms that look toxic by chance.
    min_occurrences = max(MIN_USES, math.log1p(deduplicated_ids.count()) - 2)
    partial_counts = examples.select("text", "label").mapInArrow(
        _count_terms, TERM_COUNTS_SCHEMA
    )
    term_counts = partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("texts", "toxic", "clean")]
    )
    n_texts = col("texts")
    n_toxic = col("toxic")
    n_clean = col("clean")
    candidates = term_counts.filter(
        (n_texts >= MIN_TEXTS)
        & (n_toxic >= min_occurrences)
        & (n_toxic >= MIN_PRECISION * (n_toxic + n_clean + 1))
    )
    terms = _drop_broad_stems(
        candidates.orderBy(n_clean - n_toxic, "term").take(max_entries)
    )
    return {
        "learned_words": tuple(term for term in terms if not term.endswith("*")),
        "learned_stems": tuple(term for term in terms if term.endswith("*")),
    }


def _drop_broad_stems(entries: list[Row]) -> list[str]:
    """Keep a stem only if it still exceeds the precision threshold after excluding more specific entries."""
    residual_counts = {}
    for entry in sorted(entries, key=lambda entry: -len(entry.term.rstrip("*"))):
        stem = entry.term.rstrip("*")
        n_toxic = entry.toxic
        n_clean = entry.clean
        for term, (term_toxic, term_clean) in residual_counts.items():
            if stem not in (entry.term, term) and term.startswith(stem):
                n_toxic = n_toxic - term_toxic
                n_clean = n_clean - term_clean
        if n_toxic > MIN_PRECISION * (n_toxic + n_clean):
            residual_counts[entry.term] = n_toxic, n_clean
    return sorted(residual_counts)


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Return the ids of the examples that have the smallest id in every one of their MinHash buckets."""
    hashed_df = examples.select(
        "doc_id",
        make_text_udf(_compute_minhashes, "array<float>")("text").alias("minima"),
    )
    table = (
        hashed_df.groupBy("doc_id")
        .agg(F.min("minima").alias("minima"))
        .toArrow()
        .sort_by("doc_id")
    )
    first_indices = [
        np.unique(column, return_index=True)[1]
        for column in to_matrix(table["minima"], NUM_MINHASHES).T
    ]
    keep_indices = np.flatnonzero(
        np.bincount(np.concatenate(first_indices)) == NUM_MINHASHES
    )
    return create_local_dataframe(
        examples.sparkSession,
        list(zip(table["doc_id"].take(keep_indices).to_pylist())),
        "doc_id long",
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    shingles = shingle_sets(texts, 5)
    minhashes = np.zeros((len(texts), NUM_MINHASHES), np.float32)
    nonempty_rows = np.flatnonzero(shingles.sizes)
    for column, multiplier in enumerate(
        np.random.default_rng(0).integers(0, 2**64, NUM_MINHASHES, np.uint64) | 1
    ):
        minhashes[nonempty_rows, column] = np.minimum.reduceat(
            shingles.hashes * multiplier, shingles.offsets[nonempty_rows]
        )
    return from_matrix(minhashes)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-slice counts of toxic texts, toxic occurrences and clean occurrences for each word and stem."""
    for batch in batches:
        for batch_slice in slices(
            batch, pc.binary_length(batch["text"]), 4 * SLICE_BYTES
        ):
            words = split_lowercase_words(pc.fill_null(batch_slice["text"], ""))
            row_indices, word_ids = words.distinct()
            is_toxic = np.asarray(batch_slice["label"])[row_indices] == 1
            for word_forms in (
                words.vocabulary,
                *(extract_stems(words.vocabulary, length) for length in STEM_LENGTHS),
            ):
                encoded = word_forms.dictionary_encode("encode")
                terms, term_ids = (
                    encoded.dictionary.cast(pa.string()),
                    np.asarray(encoded.indices)[word_ids],
                )
                distinct_per_text = sorted_distinct(
                    (row_indices * len(terms) + term_ids)[is_toxic]
                ) % max(1, len(terms))
                occurrences = distinct_per_text, term_ids[is_toxic], term_ids[~is_toxic]
                counts = [np.bincount(ids, minlength=len(terms)) for ids in occurrences]
                yield pa.record_batch(
                    [terms, *counts], ["term", "texts", "toxic", "clean"]
                ).drop_null()
