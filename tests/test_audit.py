"""Tests for null checks, duplicate checks and loading with invalid rows quarantined."""

from pathlib import Path

import pytest
from earshot.operators import audit
from earshot.plans.audits import dedup_history
from earshot.sources.schemas import SchemaError
from tests.datasets import TINY_HISTORY, TINY_TEST, day
from tests.helpers import bag, make_df


def test_finds_duplicates_in_tiny_history(spark):
    history = make_df(spark, TINY_HISTORY)
    assert bag(audit.find_duplicate_groups(history)) == bag([(2, "b", day(1), 3, 2)])
    assert bag(audit.duplicate_total(history)) == bag([(2,)])


def test_duplicate_total_is_null_without_duplicates(spark):
    assert bag(audit.duplicate_total(make_df(spark, TINY_TEST))) == bag([(None,)])


def test_count_nulls_counts_rows_once_and_ignores_null_like_strings(spark):
    listens = make_df(spark, [(None, None, None), (1, "", day(1)), (1, "NULL", None)])
    assert bag(audit.count_nulls(listens)) == bag([(3, 2, 1, 1, 2)])


def test_deduplication_is_idempotent(spark, tiny_dir, output):
    deduplicated = bag(dedup_history(spark, tiny_dir, output))
    assert deduplicated == bag(set(TINY_HISTORY)) == bag(dedup_history(spark, output))
