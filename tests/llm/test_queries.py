"""Tests for behavior common to all corpus queries and for the end-to-end pipeline."""

import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from earshot.llm import queries
from earshot.llm.secret_scan import MASK
from earshot.llm.tables import DOCUMENTS_SCHEMA
from earshot.llm.tokenization import decode_pieces
from earshot.sources.scratch import materialize
from tests.helpers import bag, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_words,
    prose,
    read_rows,
    add_conflicting_columns,
    write_corpus,
)

CLASSIFIERS = {queries.quality_ranking: 0.3, queries.toxicity_scores: 0.5}
BUILT_IN_ONLY_QUERIES = [
    queries.line_cleaning,
    queries.byte_balanced_shards,
    queries.secret_findings,
]
PER_DOCUMENT_QUERIES = [
    *CLASSIFIERS,
    *BUILT_IN_ONLY_QUERIES[:2],
    queries.source_mix,
    queries.piece_encoding,
    queries.near_duplicates,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES, ids=name_of)
def test_returns_one_row_per_edge_case_document(spark, odd_corpus, query):
    ids = [row.doc_id for row in query(spark, odd_corpus).collect()]
    assert sorted(ids) == [doc["doc_id"] for doc in read_rows(odd_corpus, "documents")]


@pytest.mark.parametrize(
    "query",
    [*PER_DOCUMENT_QUERIES, queries.secret_findings, corpus_pipeline.run],
    ids=name_of,
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", BUILT_IN_ONLY_QUERIES, ids=name_of)
def test_physical_plan_has_no_python_operators(spark, sample_dir, query):
    plan = query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", plan)


@pytest.mark.parametrize("query", CLASSIFIERS, ids=name_of)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, sample_dir, tmp_path, query
):
    rows = sorted(query(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= CLASSIFIERS[query])
        for row in rows
    )

    held_out_ids = {row.doc_id for row in rows if row.held_out}
    documents = [
        (doc["doc_id"], doc["text"], "xx", "elsewhere", 0)
        for doc in read_rows(sample_dir, "documents")
    ]
    labels = [
        (
            label["doc_id"],
            *(
                label[name] ^ (label["doc_id"] in held_out_ids)
                for name in ("quality", "toxic")
            ),
        )
        for label in read_rows(sample_dir, "labels")
    ]
    assert (
        sorted(query(spark, write_corpus(tmp_path, documents[::-1], labels)).collect())
        == rows
    )


def test_pipeline_handles_injected_secrets_duplicates_and_toxicity(
    spark, tmp_path, output
):
    # The insults and the password are synthetic test data.
    texts = [prose(seed, 150) for seed in range(60)]
    texts[1] += " Use password=4be19a70c3d2f85e61 there."
    texts += [texts[2], replace_words(texts[3], 1, 1)]
    texts += [
        replace_words(prose(seed, 90), seed, 5, ["idiot", "moron", "stupid"])
        for seed in range(70, 80)
    ]
    data_dir = write_corpus(
        tmp_path,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)],
    )

    corpus_pipeline.main([data_dir, output])
    rows = decode_pieces(spark.read.parquet(output)).collect()

    texts[1] = texts[1].replace("4be19a70c3d2f85e61", MASK)
    assert {row.doc_id: row.text for row in rows} == dict(enumerate(texts[:60]))
    assert Counter(Counter(row.doc_id for row in rows).values()) == {1: 30, 2: 30}


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("toxicity", [0, 1, 2, 3, 3, 4, 5, 6, 7, None]),
        ("near_dedup", [0, 1, 2, 3, 5, 6, 7, None]),
        ("secret_scan", [0, 1, 2, 3, 3, 4, 5, 6, 7, None]),
        ("source_mix", [3, 3, 4, 5, 6, None] * 2 + [7]),
        ("sentencepiece", [0, 1, 2, 3, 3, 4, 5, 6, 7, None]),
    ],
)
def test_each_stage_handles_edge_case_and_duplicate_rows(
    spark, empty_corpus, name, ids
):
    rows = [
        (doc_id, text, None, None if doc_id == 7 else "web", None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents = materialize(
        add_conflicting_columns(
            make_df(
                spark,
                [*rows, rows[3], (None, "no id", "en", "web", 5)],
                DOCUMENTS_SCHEMA,
            )
        )
    )
    result = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, documents, empty_corpus)
    )
    assert bag(result.select("doc_id")) == bag(zip(ids))
    assert result.schema == DOCUMENTS_SCHEMA or name == "sentencepiece"
