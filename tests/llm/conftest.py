"""Spark session and corpus directory fixtures for the corpus operator tests."""

import math

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, prose, write_corpus

# Low thresholds force small tables through the large-table code paths.
STRESS_SETTINGS = {
    "spark.earshot.llm.blockShingles": "8000",
    "spark.earshot.llm.broadcastIds": "1",
    "spark.earshot.llm.linksPerTask": "150",
    "spark.earshot.llm.shardNumbers": "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@pytest.fixture(scope="session")
def cramped(spark):
    session = spark.newSession()
    for key, value in STRESS_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "cramped"])
def either_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed % 9, 50) for seed in range(30))]
    documents = [
        (doc_id, text, None, ["a", "B", None][doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, [0, 1, None][doc_id % 3], [0, 0, 1, None][doc_id % 4])
        for doc_id in range(45)
    ]
    vectors = [
        [0.5, -0.25],
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [0.5, -0.25],
        [0.1, 0.2, 0.3],
    ]
    embeddings = [(10 * i, vectors[i % len(vectors)]) for i in range(-3, 40)]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), documents, labels, embeddings
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
