"""Tests for weak supervision: labeling functions, label model and classifier. The toxic texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm.label_model import fit_label_model
from earshot.llm.lexicon_mining import mine_lexicons
from earshot.llm.queries import toxicity_scores
from earshot.llm.toxicity import drop_toxic, fit_toxicity
from earshot.llm.voters import VoterEnsemble
from tests.helpers import bag, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_conflicting_columns_preserved,
    replace_words,
    make_corpus_df,
    prose,
    read_rows,
    add_conflicting_columns,
)

ENGLISH_TOXIC_WORDS = ["Idiot!", "moron,", "stupid", "“loser”", "worthless"]
SYNTHETIC_TOXIC_WORDS = [
    f"xqwy{ending}" for ending in ("ak", "el", "im", "or", "us", "ät")
]


def test_label_model_recovers_accuracies_and_detects_correlated_voters():
    rng = np.random.default_rng(1)
    true_labels = rng.random(200_000) < 0.3
    rates = np.array([[0.02, 0.7], [0.05, 0.6], [0.1, 0.8], [0.7, 0.1], [0.25, 0.5]])
    votes = rng.random((len(true_labels), 5)) < rates.T[true_labels.astype(int)]
    votes = np.column_stack(
        [
            votes,
            *(votes[:, 4] ^ (rng.random(len(true_labels)) < 0.01) for _ in range(3)),
        ]
    )
    voter_labels = np.array([1, 1, 1, 0, 1, 1, 1, 1])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(
        vote_patterns, counts, voter_labels, np.full(len(counts), np.nan)
    )

    accuracies = [
        np.mean(true_labels[fired] == label)
        for fired, label in zip(votes.T, voter_labels)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.correlations[4, 5] > 0.9 > 0.05 > abs(model.correlations[0, 1])
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4, 4, 4]
    majority_vote = votes @ (2 * voter_labels - 1) > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == true_labels)
        > np.mean(majority_vote == true_labels) + 0.1
    )


def test_pattern_voters_detect_toxicity_missed_by_lexicons():
    ensemble = VoterEnsemble()
    votes = ensemble.vote(
        ensemble.read(
            pa.array(["I will KILL you", "what the f**k", "Take out the bins.", ""])
        )
    )
    fired = [
        {name for name, vote in zip(ensemble.claims, row) if vote} for row in votes
    ]
    assert fired == [
        {"threat"},
        {"masked_profanity"},
        {"no_abuse", "stray_abuse"},
        {"no_abuse", "stray_abuse"},
    ]


def test_drops_toxic_rows_and_keeps_edge_cases_without_labels(spark):
    clean = [
        *enumerate([*EDGE_CASE_TEXTS, *(prose(seed, 120) for seed in range(300))]),
        (None, "no id"),
        (3, "one"),
    ]
    clean.append((500, prose(1, 900) + " Take out the trash."))
    toxic = [
        (1000 + seed, replace_words(prose(seed, 120), seed, 4, ENGLISH_TOXIC_WORDS))
        for seed in range(40)
    ]
    documents = add_conflicting_columns(make_df(spark, clean + toxic, TEXTS_SCHEMA))
    model = fit_toxicity(documents)
    filtered_rows = drop_toxic(documents, model).collect()
    assert bag(row[:2] for row in filtered_rows) == bag(clean)
    assert model.voter_accuracies()["sustained_abuse"] > 0.9
    assert_conflicting_columns_preserved(filtered_rows[0])


def test_learns_toxic_words_from_labels_without_near_duplicate_bias(spark):
    texts = [
        replace_words(
            prose(seed, 100), seed, 4 * (seed % 8 == 0), SYNTHETIC_TOXIC_WORDS
        )
        for seed in range(400)
    ]
    texts += [replace_words(texts[0] + " harmless", seed, 1) for seed in range(200)]
    labels = [
        (doc_id, int(doc_id % 8 == 0 or doc_id >= 400))
        for doc_id in [*range(200), *range(400, 600)]
    ]
    documents = make_corpus_df(spark, texts)
    model = fit_toxicity(
        documents,
        make_df(
            spark, [*labels, (None, 1), (1, None), (0, 0)], "doc_id long, label int"
        ),
    )
    assert "harmless" not in model.panel.lexicons["learned_words"]
    filtered_df = drop_toxic(documents.filter("doc_id BETWEEN 200 AND 399"), model)
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in range(200, 400) if doc_id % 8
    }


def test_does_not_learn_stems_shared_with_non_toxic_words(spark):
    texts = [
        f"{prose(seed, 30)} {'qxzvile' if seed < 40 else 'qxzkind' if seed < 45 else ''}"
        for seed in range(200)
    ]
    labels = make_df(
        spark,
        [(doc_id, int(doc_id < 40)) for doc_id in range(200)],
        "doc_id long, label int",
    )
    assert mine_lexicons(make_corpus_df(spark, texts), labels, 6) == {
        "learned_words": ("qxzvile",),
        "learned_stems": (),
    }


def test_held_out_accuracy(spark, large_dir):
    rows_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, large_dir).collect()
    }
    held_out = [
        label
        for label in read_rows(large_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    confusion_matrix = bag(
        (label["toxic"], rows_by_id[label["doc_id"]].predicted) for label in held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
