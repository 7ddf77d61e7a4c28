"""Queries that run the corpus operators on the full tables in a data directory, with standard parameters."""

import math
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    exp,
    floor,
    forall,
    lit,
    size,
    transform,
)

from earshot.llm.flow import Source
from earshot.llm.line_rules import clean_lines
from earshot.llm.minhash import HammingIndex
from earshot.llm.mixing import MixResult, mix_sources
from earshot.llm.near_duplicates import near_duplicate_components
from earshot.llm.quality import fit_ranker, preferences_from_labels, rank_quality
from earshot.llm.secret_scan import fit_scanner
from earshot.llm.sharding import shard_by_bytes
from earshot.llm.starter_findings import generate_synthetic_findings
from earshot.llm.tables import CorpusFolder, is_held_out
from earshot.llm.tokenization import encode_pieces
from earshot.llm.toxicity import fit_toxicity
from earshot.llm.va_file import build_va_file
from earshot.operators.skew import join_null_safe

SOURCE_WEIGHTS = (5, 2, 1)

# Minimum scores for classifying a document as high quality and as toxic, respectively.
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.5


def build_standard_mix(documents: DataFrame) -> MixResult:
    """Sample 150% of the corpus word count, using each document at most twice.

    Sources are weighted 5, 2, 1, 5, ... in name order.
    """

    def assign_weights(sources: list[Source]) -> dict[Source, int]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mix_sources(documents, assign_weights, budget=1.5, max_repeats=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's size and target."""
    mix = build_standard_mix(CorpusFolder(spark, data_dir).documents())
    joined = join_null_safe(mix.documents, broadcast(mix.sources), ["source"])
    n_copies = size("drawn_for")
    sampled_words = (col("size") * n_copies).alias("taken")
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        n_copies.alias("copies"),
    )


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, its removed line counts, and whether it is kept."""
    cleaned = clean_lines(CorpusFolder(spark, data_dir).documents())
    return cleaned.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ],
        *[
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "lost_chars",
        ],
        crc32("clean_text").alias("clean_text_crc32"),
    )


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a ranker trained on labelled pairs. The quantile threshold maps to score 0.3."""
    folder = CorpusFolder(spark, data_dir)
    documents = folder.documents()
    ranker = fit_ranker(
        documents, preferences_from_labels(folder.training_labels("quality"))
    )
    score = 1 / (
        1 + exp(-col("margin") - math.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD)))
    )
    return _select_predictions(
        rank_quality(documents, ranker).withColumn("score", score),
        QUALITY_THRESHOLD,
        "strength",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 20, find the top 20 other vectors by quantized inner product."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    quantized = transform("embedding", lambda value: floor(64 * value))
    vectors = (
        CorpusFolder(spark, data_dir)
        .embeddings()
        .filter(is_finite)
        .select("vec_id", quantized.alias("vector"))
    )
    return build_va_file(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20, exclude_own_id=True
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, and report whether they decode to the original text."""
    encoded = encode_pieces(CorpusFolder(spark, data_dir).documents())
    return encoded.select("doc_id", "n_tokens", "round_trip", "token_ids")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards of roughly equal byte size."""
    documents = (
        CorpusFolder(spark, data_dir)
        .documents()
        .withColumn("text_crc32", crc32("text"))
    )
    sharded = shard_by_bytes(documents, 16).withColumns(
        {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.85."""
    return near_duplicate_components(
        CorpusFolder(spark, data_dir).documents(), 3, HammingIndex(similarity=0.85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained by weak supervision."""
    folder = CorpusFolder(spark, data_dir)
    documents = folder.documents()
    model = fit_toxicity(documents, folder.training_labels("toxic"))
    return _select_predictions(
        documents.withColumn("score", model.probability()), TOXICITY_THRESHOLD
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each candidate secret's position and random forest prediction, using ``source`` as the path."""
    return fit_scanner(generate_synthetic_findings(spark)).findings(
        CorpusFolder(spark, data_dir).documents(), path="source"
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
