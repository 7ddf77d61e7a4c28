"""A toxicity classifier trained by weak supervision.

Lexicon and pattern voters (labelling functions) are applied to every document. A label model estimates their
accuracies and dependencies from the frequency of each vote combination. Its posteriors are the soft labels
for a linear classifier, which also uses bag-of-words features and so can generalize beyond the lexicons.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

from earshot.llm.batches import hash_strings, lengths_to_offsets, make_text_udf
from earshot.llm.frames import bounded_sample, create_local_dataframe
from earshot.llm.label_model import LabelModel, fit_label_model
from earshot.llm.lexicon_mining import mine_lexicons
from earshot.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from earshot.llm.voters import DENSE, STRAY, VoterEnsemble, Signals
from earshot.sources.scratch import materialize, scratch_scope

# Number of hashed word features. The ensemble's signal features are appended after them.
N_WORD_FEATURES = 2**17


@dataclass(frozen=True)
class ToxicityConfig:
    """Training limits and hyperparameters. The label model always uses the votes on all documents.

    At most ``max_labelled`` ground-truth labels are used, to learn ``max_learned_entries`` lexicon entries and to
    anchor the label model. The classifier is fitted on a sample of weakly labelled documents containing
    about ``max_training_words`` words and at most ``max_training_documents`` texts.
    """

    max_labelled: int = 30_000
    max_learned_entries: int = 2_000
    max_training_documents: int = 20_000
    max_training_words: int = 3_000_000
    word_penalty: float = 1.0
    signal_penalty: float = 0.1
    seed: int = 42


DEFAULT_CONFIG = ToxicityConfig()
DEFAULT_ENSEMBLE = VoterEnsemble()


@dataclass(frozen=True)
class ToxicityModel:
    """The voter ensemble, its fitted label model, and the classifier weights."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def probability(self, text: Column | str = "text") -> Column:
        """Return the toxicity probability of the full text. Null is scored as an empty text, which is non-toxic."""
        ensemble, weights = self.panel, self.weights
        return make_text_udf(
            lambda texts: pa.array(
                sigmoid(_build_features(ensemble.read(texts)) @ weights)
            ),
            "double",
        )(text)

    def voter_accuracies(self) -> dict[str, float]:
        """Return each voter's estimated accuracy when it does not abstain."""
        return dict(zip(self.panel.claims, self.label_model.accuracies.tolist()))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    ensemble: VoterEnsemble = DEFAULT_ENSEMBLE,
    config: ToxicityConfig = DEFAULT_CONFIG,
) -> ToxicityModel:
    """Train on a corpus. Optional ``labels`` (``doc_id``, ``label``) add two learned lexicons to the ensemble.

    Scores depend only on the text. Labels with a null or unknown id are ignored, and an id with conflicting
    labels counts as toxic. Duplicate rows are counted separately. An empty corpus gives a model that scores 0.5.
    """
    spark = documents.sparkSession
    with scratch_scope(spark):
        gold_labels = create_local_dataframe(spark, [], "doc_id long, label int")
        if labels is not None:
            valid_labels = (
                labels.filter(col("label").isin(0, 1))
                .groupBy("doc_id")
                .agg(F.max("label").alias("label"))
            )
            gold_labels = materialize(
                bounded_sample(valid_labels.dropna(), config.max_labelled, config.seed)
            )
            learned_lexicons = mine_lexicons(
                documents, gold_labels, config.max_learned_entries
            )
            ensemble = replace(
                ensemble, lexicons={**ensemble.lexicons, **learned_lexicons}
            )
        vote_counts = _count_votes(documents, gold_labels, ensemble)

    voter_labels = np.array(list(ensemble.claims.values()))
    counts, true_labels = (
        np.asarray(vote_counts[name].cast(pa.float64()))
        for name in ("n_documents", "label")
    )
    label_model = fit_label_model(
        _unpack_votes(vote_counts["votes"], len(voter_labels)),
        counts,
        voter_labels,
        true_labels,
    )

    n_words = pc.sum(vote_counts["n_words"]).as_py() or 1
    fraction = min(
        config.max_training_words / n_words,
        config.max_training_documents / max(1, counts.sum()),
    )
    votes, features = _collect_training_sample(documents, ensemble, fraction, config)
    penalties = np.where(
        np.arange(features.shape[1]) < N_WORD_FEATURES,
        config.word_penalty,
        config.signal_penalty,
    )
    return ToxicityModel(
        ensemble,
        label_model,
        fit_logistic(features, label_model.posterior(votes), penalties),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity probability is below ``threshold``, preserving all columns."""
    return documents.filter(model.probability() < threshold)


def _count_votes(
    documents: DataFrame, gold_labels: DataFrame, ensemble: VoterEnsemble
) -> pa.Table:
    """Count documents and words for each combination of votes and ground-truth label."""

    def apply_voters(texts: pa.Array) -> pa.Array:
        signals = ensemble.read(texts)
        return pa.StructArray.from_arrays(
            [_pack_votes(ensemble.vote(signals)), signals.words.counts],
            ["votes", "n_words"],
        )

    votes_df = documents.select(
        "doc_id",
        make_text_udf(apply_voters, "votes long, n_words long")("text").alias("ballot"),
    )
    groups = (
        votes_df.select("doc_id", "ballot.*")
        .join(broadcast(gold_labels), "doc_id", "left")
        .groupBy("votes", "label")
    )
    vote_counts = groups.agg(
        count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )
    return vote_counts.toArrow().sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )


def _collect_training_sample(
    documents: DataFrame,
    ensemble: VoterEnsemble,
    fraction: float,
    config: ToxicityConfig,
) -> tuple[np.ndarray, SparseMatrix]:
    """Sample the distinct texts and collect their votes and features to the driver."""

    def featurize(texts: pa.Array) -> pa.Array:
        signals = ensemble.read(texts)
        features = _build_features(signals)
        order = np.argsort(features.rows, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(features.rows, minlength=len(texts))
        ).astype(np.int32)
        entries = features.columns[order].astype(np.int32), features.values[
            order
        ].astype(np.float32)
        fields = [
            pa.array(_pack_votes(ensemble.vote(signals))),
            *(pa.ListArray.from_arrays(offsets, array) for array in entries),
        ]
        return pa.StructArray.from_arrays(fields, ["votes", "columns", "values"])

    hashed_df = documents.select(
        "text", (xxhash64(lit(config.seed), "text") / 2.0**64 + 0.5).alias("draw")
    )
    example = make_text_udf(
        featurize, "votes long, columns array<int>, values array<float>"
    )("text")
    examples = (
        hashed_df.filter(col("draw") < fraction)
        .distinct()
        .select("draw", example.alias("example"))
    )
    rows = (
        examples.select("draw", "example.*")
        .toArrow()
        .sort_by("draw")[: config.max_training_documents]
    )
    columns, values = (
        np.asarray(pc.list_flatten(rows[name])) for name in ("columns", "values")
    )
    row_indices = np.repeat(
        np.arange(len(rows)), np.asarray(pc.list_value_length(rows["columns"]))
    )
    shape = len(rows), _build_features(ensemble.read(pa.array([""]))).shape[1]
    return _unpack_votes(rows["votes"], len(ensemble.claims)), SparseMatrix(
        row_indices, columns.astype(np.int64), values, shape
    )


def _build_features(signals: Signals) -> SparseMatrix:
    """Build L2-normalized binary bag-of-words features, followed by bounded signal features."""
    n_texts = len(signals.hits)
    rows, columns = signals.words.distinct(
        hash_strings(signals.words.vocabulary) % N_WORD_FEATURES
    )
    values = 1 / np.sqrt(np.bincount(rows)[rows])

    strengths = (
        np.minimum(signals.densities / DENSE, 1),
        signals.uses >= 2,
        np.minimum(signals.hits / 3, 1),
    )
    multi_hit_density = (signals.hits >= 2) * np.minimum(signals.densities / STRAY, 1)
    signal_features = np.column_stack(
        [np.ones(n_texts), *strengths, multi_hit_density, signals.matches]
    )
    signal_rows, signal_columns = np.nonzero(signal_features)
    return SparseMatrix(
        np.append(rows, signal_rows),
        np.append(columns, N_WORD_FEATURES + signal_columns),
        np.append(values, signal_features[signal_rows, signal_columns]),
        (n_texts, N_WORD_FEATURES + signal_features.shape[1]),
    )


def _pack_votes(votes: np.ndarray) -> np.ndarray:
    return votes @ (1 << np.arange(votes.shape[1]))


def _unpack_votes(packed: pa.ChunkedArray, n_voters: int) -> np.ndarray:
    return np.asarray(packed)[:, None] >> np.arange(n_voters) & 1 == 1
