"""Spark session and data directory fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from earshot.session import build_session
from earshot.sources.scratch import scratch_scope
from tests import datasets

LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
}

# Low thresholds force small tables through the large-table code paths: skewed keys, many blocks, no broadcast joins.
STRESS_SETTINGS = {
    "spark.earshot.heavyKeyRows": "60",
    "spark.earshot.tileRows": "128",
    "spark.earshot.blockBytes": "60000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", LOCAL_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    session = spark.newSession()
    for key, value in STRESS_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "strained"])
def any_session(request):
    return request.getfixturevalue(request.param)


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def realistic_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write_data_folder(
        tmp_path_factory.mktemp("awkward"),
        n_files=3,
        **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def lopsided_dir(tmp_path_factory):
    return datasets.write_data_folder(
        tmp_path_factory.mktemp("lopsided"), **datasets.make_empty_join_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    return datasets.write_data_folder(
        tmp_path_factory.mktemp("tiny"),
        interactions_train=datasets.TINY_HISTORY,
        interactions_train_small=datasets.TINY_HISTORY,
        interactions_test=datasets.TINY_TEST,
    )


@pytest.fixture(
    params=[
        ("spark", "realistic_dir"),
        ("strained", "awkward_dir"),
        ("spark", "empty_dir"),
    ],
    ids="-".join,
)
def case(request):
    """Return a (session, data directory) pair to pass to a query."""
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
