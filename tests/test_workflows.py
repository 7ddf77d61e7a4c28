"""Tests for the end-to-end model comparison, publishing and the nightly refresh."""

from pathlib import Path

import pytest

from earshot.jobs import comparison
from earshot.plans.popularity_sql import POPULARITY_USER_METRICS
from earshot.sources import schemas
from earshot.sources.tables import HISTORY, DataFolder
from tests.datasets import TINY_HISTORY

POPULARITY_ROWS = f"""
SELECT split_name, count(*), avg(average_precision), avg(n_hits) / 100 FROM ({POPULARITY_USER_METRICS}) GROUP BY ALL
"""


def test_compare_models_validates_all_input_schemas_before_writing(
    spark, tiny_dir, output
):
    data_folder = DataFolder(spark, tiny_dir)
    with pytest.raises(schemas.SchemaError):
        comparison.compare_models(
            spark,
            data_folder.path(HISTORY),
            data_folder.path(HISTORY),
            data_folder.path("orders"),
            output,
        )
    assert not Path(output).exists()
