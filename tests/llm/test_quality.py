"""Tests for ranking documents from pairwise preferences and filtering at a quantile threshold."""

import numpy as np
import pyarrow as pa
import pytest

from earshot.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from earshot.llm.quality import (
    StrengthHistogram,
    fit_ranker,
    preferences_from_labels,
    rank_quality,
    extract_text_features,
)
from earshot.llm.queries import quality_ranking
from tests.helpers import make_df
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

PREFERENCES_SCHEMA = "winner_id long, loser_id long"


@pytest.fixture(scope="module")
def graded(spark):
    """Return synthetic documents with noise proportional to ``doc_id % 5``, and a ranker fitted on the first half."""
    texts = [
        replace_words(prose(seed, 100), seed, 15 * (seed % 5), ["$$$", "###"])
        for seed in range(200)
    ]
    documents = make_corpus_df(spark, texts)
    pairs = [
        (winner, loser)
        for winner in range(50)
        for loser in range(50, 100)
        if winner % 5 < loser % 5
    ]
    return documents, fit_ranker(
        documents, make_df(spark, [*pairs, (None, 1), (1, 999)], PREFERENCES_SCHEMA)
    )


def test_logistic_fit_converges_on_dense_and_sparse_features():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(300, 6)) * (rng.random((300, 6)) < 0.5)
    targets = sigmoid(dense @ np.arange(6))
    nonzero_indices = np.nonzero(dense)
    for features in (
        dense,
        SparseMatrix(*nonzero_indices, dense[nonzero_indices], dense.shape),
    ):
        assert fit_logistic(features, targets, 1e-6) == pytest.approx(
            np.arange(6), abs=0.02
        )


def test_ranker_generalizes_from_preferences_to_unseen_documents(graded):
    documents, ranker = graded
    rows = ranker.score(documents.filter("doc_id >= 100")).collect()
    pairs = [
        (winner, loser)
        for winner in rows
        for loser in rows
        if winner.doc_id % 5 < loser.doc_id % 5
    ]
    assert np.mean([winner.strength > loser.strength for winner, loser in pairs]) > 0.98


@pytest.mark.parametrize(("share", "n_kept"), [(0, 200), (0.2, 160), (1, 0)])
def test_threshold_is_exact_quantile(graded, share, n_kept):
    rows = sorted(
        rank_quality(*graded, drop_share=share).collect(), key=lambda row: -row.strength
    )
    assert [row.kept for row in rows] == [True] * n_kept + [False] * (200 - n_kept)


def test_keeps_documents_tied_at_quantile():
    assert (
        StrengthHistogram(np.array([1.0, 2.0, 4.0]), np.array([1, 8, 1])).quantile(0.5)
        == 1.5
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS] + ["one", "one one"])
    per_text_features = [
        extract_text_features(texts[i : i + 1]) for i in range(len(texts))
    ]
    assert np.array_equal(extract_text_features(texts), np.vstack(per_text_features))


def test_scores_edge_case_and_duplicate_rows(spark, graded):
    documents = add_conflicting_columns(
        make_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, None), (3, "one")], TEXTS_SCHEMA
        )
    )
    strengths = [row.strength for row in graded[1].score(documents).collect()]
    assert (
        strengths[0] == strengths[1] == strengths[-2] == 0
        and strengths[3] == strengths[-1]
    )
    assert rank_quality(documents, graded[1]).dropna(subset="kept").count() == len(
        strengths
    )
    assert_conflicting_columns_preserved(graded[1].score(documents).first())


def test_labels_produce_linear_number_of_preference_pairs(spark):
    rows = [(doc_id, int(doc_id >= 3)) for doc_id in range(10)] + [
        (None, 0),
        (10, None),
    ]
    labels = make_df(spark, rows, "doc_id long, label int")
    winners, losers = zip(*preferences_from_labels(labels).collect())
    assert (len(winners), set(winners), set(losers)) == (
        14,
        set(range(3, 10)),
        {0, 1, 2},
    )
    assert preferences_from_labels(labels.filter("label = 1")).isEmpty()


def test_held_out_accuracy(spark, realistic_dir):
    rows = {row.doc_id: row for row in quality_ranking(spark, realistic_dir).collect()}
    held_out = [
        label
        for label in read_rows(realistic_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [rows[label["doc_id"]].predicted == label["quality"] for label in held_out]
        )
        >= 0.98
    )
