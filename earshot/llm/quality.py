"""A quality classifier trained on pairwise preferences with the Bradley-Terry model (Biometrika, 1952).

A document's *strength* is a linear function of its text features, and document A is preferred to B with
probability sigmoid(strength(A) - strength(B)). The weights are fitted by logistic regression on the feature
differences of preference pairs. The corpus is then thresholded at a quantile of its strengths.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    row_number,
    xxhash64,
)

from earshot.functions.arrow import from_matrix, lookup_indices, to_matrix
from earshot.llm.batches import (
    offsets_to_row_indices,
    split_words,
    make_text_udf,
    to_bytes,
)
from earshot.llm.frames import bounded_sample
from earshot.llm.logistic import fit_logistic, sigmoid
from earshot.sources.scratch import materialize, scratch_scope

# Each class's fraction of a text's bytes is a feature. All other bytes form one additional class.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "|<>",
    "#*$%&",
    "{}[]=_\\/~^@",
)
N_FEATURES = len(CHARACTER_CLASSES) + 7

# Strengths are rounded and clipped so that a histogram of at most 200,001 bins gives exact quantiles.
STRENGTH_DECIMALS, MAX_STRENGTH = 3, 100.0


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute character class, length, and word and line repetition features over each full text."""
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    (data, offsets), n_classes = to_bytes(texts), len(CHARACTER_CLASSES) + 1
    class_counts = np.bincount(
        offsets_to_row_indices(offsets) * n_classes + byte_to_class[data],
        minlength=len(texts) * n_classes,
    ).reshape(-1, n_classes)

    words = split_words(texts)
    lines = split_words(texts, b"\n")
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(offsets_to_row_indices(words.offsets), prepend=-1) == 0
    )
    lengths = np.asarray(pc.binary_length(words.vocabulary))[words.ids]
    ratios = [
        *(class_counts.T / np.maximum(np.diff(offsets), 1)),
        *(
            words.count_where(mask) / np.maximum(words.counts, 1)
            for mask in (repeats_previous, lengths <= 3, lengths >= 20)
        ),
        *(
            np.bincount(tokens.distinct()[0], minlength=len(texts))
            / np.maximum(tokens.counts, 1)
            for tokens in (words, lines)
        ),
    ]
    return np.stack([*np.sqrt(ratios), np.log1p(words.counts) / 10], axis=1)


@dataclass(frozen=True)
class QualityRanker:
    """Feature ``weights``, plus the slope and intercept that map a strength to the log odds of low quality."""

    weights: np.ndarray
    calibration: np.ndarray

    def chance_of_poor(self, strengths: np.ndarray) -> np.ndarray:
        """Return, for each strength, the probability of low quality (the losing class in the training pairs)."""
        return sigmoid(np.polyval(self.calibration, strengths))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``strength``, computed over the full text. Null and empty texts score 0; other columns are not used."""

        def compute_strengths(texts: pa.Array) -> pa.Array:
            raw = (extract_text_features(texts) * self.weights).sum(axis=1)
            return pa.array(
                raw.clip(-MAX_STRENGTH, MAX_STRENGTH).round(STRENGTH_DECIMALS)
            )

        return documents.withColumn(
            "strength", make_text_udf(compute_strengths, "double")("text")
        )


def preferences_from_labels(
    labels: DataFrame,
    max_labelled: int = 10_000,
    pairs_per_document: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Pair documents with ``label`` 1 (``winner_id``) with documents with label 0 (``loser_id``).

    Samples at most ``max_labelled`` rows and uses each in at least ``pairs_per_document`` pairs. Rows with a
    null id or label are ignored. The result is empty unless both labels are present.
    """
    valid_labels = labels.select("doc_id", "label").filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    row_index = (
        row_number().over(
            Window.partitionBy("label").orderBy(xxhash64("doc_id", lit(seed)))
        )
        - 1
    )
    indexed = materialize(
        bounded_sample(valid_labels, max_labelled, seed).withColumn("place", row_index)
    )
    counts = dict(indexed.groupBy("label").count().collect())
    n_losers = counts.get(0, 1)
    n_winners = counts.get(1, 1)
    # Each pass over the majority class shifts the pairing by one.
    pairs_per_pass = max(n_losers, n_winners)
    pairs = labels.sparkSession.range(pairs_per_document * pairs_per_pass).selectExpr(
        f"id % {n_winners} AS winner",
        f"(id + id DIV {pairs_per_pass}) % {n_losers} AS loser",
    )
    for label, side in ((1, "winner"), (0, "loser")):
        side_ids = (
            indexed.filter(col("label") == label)
            .select("place", "doc_id")
            .toDF(side, f"{side}_id")
        )
        pairs = pairs.join(broadcast(side_ids), side)
    return pairs.select("winner_id", "loser_id")


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 20_000,
    penalty: float = 0.03,
    seed: int = 42,
) -> QualityRanker:
    """Fit a ranker on a sample of at most ``max_pairs`` (``winner_id``, ``loser_id``) pairs.

    Pairs with a null or unknown id are ignored; if none remain, all strengths are 0. Documents are
    deduplicated by id.
    """
    features_udf = make_text_udf(
        lambda texts: from_matrix(extract_text_features(texts)), "array<double>"
    )
    with scratch_scope(documents.sparkSession):
        id_cols = [col(name).cast("long") for name in ("winner_id", "loser_id")]
        pairs = materialize(
            bounded_sample(preferences.select(*id_cols).dropna(), max_pairs, seed)
        )
        ids = pairs.select(explode(array("winner_id", "loser_id")).alias("doc_id"))
        training_docs = documents.select(col("doc_id").cast("long"), "text").join(
            broadcast(ids), "doc_id", "left_semi"
        )
        featurized = training_docs.select(
            "doc_id", features_udf("text").alias("features")
        )
        doc_features, pairs = (
            featurized.groupBy("doc_id")
            .agg(F.min("features").alias("features"))
            .toArrow(),
            pairs.toArrow(),
        )

    pairs = pairs.filter(
        pc.and_(*(pc.is_in(side, doc_features["doc_id"]) for side in pairs.columns))
    )
    features = to_matrix(doc_features["features"], N_FEATURES)
    winners, losers = (
        features[lookup_indices(side, doc_features["doc_id"])] for side in pairs.columns
    )
    weights = fit_logistic(winners - losers, np.ones(len(pairs)), penalty)
    return QualityRanker(weights, _calibrate(winners @ weights, losers @ weights))


@dataclass(frozen=True)
class StrengthHistogram:
    """The distinct ``strengths`` in a corpus, in ascending order, and their document ``counts``."""

    strengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, scored: DataFrame) -> "StrengthHistogram":
        """Build the histogram from all scored documents."""
        bins = (
            scored.groupBy("strength")
            .agg(count("*").alias("n"))
            .toArrow()
            .sort_by("strength")
        )
        return cls(np.asarray(bins["strength"]), np.asarray(bins["n"]))

    def poor_share(self, ranker: QualityRanker) -> float:
        """Estimate the fraction of low-quality documents in the corpus."""
        return min(
            1.0,
            self.counts
            @ ranker.chance_of_poor(self.strengths)
            / max(1, self.counts.sum()),
        )

    def quantile(self, share: float) -> float:
        """Return the threshold, midway between two strengths, with at most ``share`` of the documents below it.

        Documents tied at the quantile all fall above the threshold. Returns 0 for an empty histogram.
        """
        if not 0 <= share <= 1:
            raise ValueError(f"share must be from 0 to 1, got {share}")
        if not len(self.strengths):
            return 0.0
        n_below = np.searchsorted(
            np.cumsum(self.counts) / self.counts.sum(), share, "right"
        )
        padded = np.concatenate(
            [self.strengths[:1] - 1, self.strengths, self.strengths[-1:] + 1]
        )
        return float(padded[n_below : n_below + 2].mean())


def rank_quality(
    documents: DataFrame, ranker: QualityRanker, drop_share: float | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``margin`` over the ``drop_share`` quantile, and ``kept`` flag.

    The quantile is exact and covers all rows, including duplicates and null ids. ``drop_share`` defaults
    to the estimated fraction of low-quality documents. Empty input returns an empty result.
    """
    scored = materialize(ranker.score(documents.select("doc_id", "text")).drop("text"))
    histogram = StrengthHistogram.of(scored)
    threshold = histogram.quantile(
        histogram.poor_share(ranker) if drop_share is None else drop_share
    )
    return scored.withColumns(
        {"margin": col("strength") - threshold, "kept": col("strength") >= threshold}
    )


def _calibrate(winner_strengths: np.ndarray, loser_strengths: np.ndarray) -> np.ndarray:
    strengths = np.concatenate([winner_strengths, loser_strengths])
    mean = strengths.sum() / max(1, len(strengths))
    slope, intercept = fit_logistic(
        np.vander(strengths - mean, 2), np.repeat([0, 1], len(winner_strengths)), 1e-3
    )
    return np.array([slope, intercept - slope * mean])
