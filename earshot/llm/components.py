"""Connected components of a graph stored as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, inline

from earshot.limits import ConfigLimit
from earshot.sources.scratch import materialize, release

EDGE_SCHEMA = "node long, root long"

EDGES_PER_TASK = ConfigLimit("spark.earshot.llm.linksPerTask", 1_000_000)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a materialized edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. Each task contracts its partition into star graphs. Pointer jumping and
    repartitioning by node then repeat until no stars overlap. No step collects all members of a component:
    a large component is just a skewed join key, which adaptive query execution (AQE) splits.
    """
    n_tasks = max(1, math.ceil(edges.count() / EDGES_PER_TASK.of(edges.sparkSession)))
    stars = materialize(edges.coalesce(n_tasks).mapInArrow(_to_stars, EDGE_SCHEMA))
    while _has_overlapping_stars(stars):
        parents = materialize(
            stars.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        )
        shortcuts = stars.join(parents, "root", "left").select(
            "node", coalesce("parent", "root").alias("root")
        )
        previous = stars
        stars = materialize(
            shortcuts.repartition(n_tasks, "node").mapInArrow(_to_stars, EDGE_SCHEMA)
        )
        release(previous)
        release(parents)
    return stars


def _has_overlapping_stars(stars: DataFrame) -> bool:
    """Check whether any node has multiple roots, or is both a child and a root."""
    endpoints = stars.select(
        inline(expr("array((node AS id, 1 AS n_roots), (root AS id, 0 AS n_roots))"))
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("n_roots").alias("n_roots"), count("*").alias("n_links")
    )
    return degrees.filter("n_roots > 0 AND n_links > 1").count() > 0


def _to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if not endpoints:
        return
    nodes, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
    parent = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    roots = nodes[parent]
    yield pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
