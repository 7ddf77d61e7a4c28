"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

Texts with identical shingle sets are collapsed into one *node*, which gets a surrogate key because document
ids may not be unique. Nodes that share a Hamming index key are compared in tiles of bounded size. The verified
edges are mapped to each node's smallest document id and grouped into connected components.
"""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    inline,
    isnull,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from earshot.functions.arrow import pack_rows
from earshot.limits import shuffle_partitions
from earshot.llm.batches import make_text_udf
from earshot.llm.components import EDGE_SCHEMA, connected_components
from earshot.llm.expressions import temp_column_name
from earshot.llm.frames import broadcast_if_small
from earshot.llm.minhash import HammingIndex, shingle_sets
from earshot.llm.near_tiles import (
    assign_primary_buckets,
    assign_secondary_tiles,
    assign_primary_tiles,
    link_tile,
    exclude_nodes,
)
from earshot.sources.scratch import keep, materialize, scratch_scope

DEFAULT_INDEX = HammingIndex()

# Join keys used to look up a node's text in the documents.
ORIGIN = ["doc_id", "text_hash"]


def near_duplicate_components(
    documents: DataFrame, width: int = 5, index: HammingIndex = DEFAULT_INDEX
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Two documents match if the ``width``-word shingle sets of their full texts meet the index's Jaccard
    similarity threshold. Every pair within the index's radius is either verified against the full sets
    (of 64-bit shingle hashes) or already connected. Bucket sizes and candidate counts are not capped.

    Texts that are null or contain no words have no shingles and never match. Rows with a null id never
    match either; they are kept and have no component. Rows that share an id are treated as one document
    with the edges of all their texts. Empty input returns an empty DataFrame.
    """
    with scratch_scope(documents.sparkSession):
        sketch_udf = make_text_udf(
            lambda texts: _compute_sketches(texts, width, index),
            "n_shingles long, fingerprint binary, signature binary",
        )
        texts = documents.select(
            col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
        )
        sketches = materialize(
            texts.withColumn("sketch", sketch_udf("text")).select(*ORIGIN, "sketch.*")
        )
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        nodes = _Nodes.of(valid_sketches, texts)

        postings = _find_shared_keys(nodes.table, index)
        primary_buckets = assign_primary_buckets(postings)
        skewed_nodes = primary_buckets.filter("n_blocks > 1").select("node")
        if not skewed_nodes.isEmpty():
            primary_buckets = exclude_nodes(
                primary_buckets,
                _find_unlinkable_nodes(nodes, skewed_nodes, postings, width, index),
            )
        primary_components = connected_components(
            _link(nodes, assign_primary_tiles(primary_buckets), width, index)
        )
        secondary_edges = _link(
            nodes,
            assign_secondary_tiles(postings, primary_buckets, primary_components),
            width,
            index,
        )
        components = connected_components(
            nodes.between_ids(primary_components.union(secondary_edges)).union(
                nodes.link_copies(valid_sketches)
            )
        )

        result_columns = {
            "component_id": coalesce("root", "doc_id"),
            "kept": isnull("root"),
        }
        joined_df = sketches.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return keep(
            materialize(
                joined_df.withColumns(result_columns).select(
                    "doc_id", "n_shingles", *result_columns
                )
            )
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, index: HammingIndex = DEFAULT_INDEX
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each component and all rows with a null id.

    All columns are preserved. If several rows share a retained id, the one whose text sorts first is kept.
    """
    components = near_duplicate_components(documents, width, index).filter(
        "doc_id IS NOT NULL"
    )
    ids_to_deduplicate = materialize(
        components.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )

    def filter_by_ids(ids_df: DataFrame, how: str) -> DataFrame:
        id_col = temp_column_name("id")
        lookup_df = broadcast_if_small(ids_df.select("doc_id").toDF(id_col))
        return documents.join(lookup_df, col("doc_id") == col(id_col), how)

    unique_df = filter_by_ids(ids_to_deduplicate, "left_anti")
    repeated_ids = ids_to_deduplicate.filter("kept")
    if repeated_ids.isEmpty():
        return unique_df
    row_number_col = temp_column_name("place")
    ranked_df = filter_by_ids(repeated_ids, "left_semi").withColumn(
        row_number_col,
        row_number().over(Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))),
    )
    return unique_df.union(
        ranked_df.filter(col(row_number_col) == 1).drop(row_number_col)
    )


@dataclass(frozen=True)
class _Nodes:
    """A materialized ``table`` of distinct shingle sets, each with join keys to a representative row in ``texts``."""

    table: DataFrame
    texts: DataFrame

    @classmethod
    def of(cls, sketches: DataFrame, texts: DataFrame) -> "_Nodes":
        """Assign a node id to each distinct set. Ids are materialized before use, and their order affects no result."""
        origin_aggs = F.min("doc_id").alias("doc_id"), min_by(
            "text_hash", "doc_id"
        ).alias("text_hash")
        distinct_sketches = sketches.groupBy(
            "fingerprint", "signature", "n_shingles"
        ).agg(*origin_aggs)
        return cls(
            materialize(
                distinct_sketches.withColumn("node", monotonically_increasing_id())
            ),
            texts,
        )

    def with_texts(self, rows: DataFrame) -> DataFrame:
        """Add the ``text`` of each row's ``node``. If the ids can be broadcast, only the matching texts are shuffled."""
        keyed_df = materialize(rows.join(self._merged("node", *ORIGIN), "node"))
        matched_texts = self.texts.join(
            broadcast_if_small(keyed_df.select("doc_id")), "doc_id", "left_semi"
        )
        return (
            matched_texts.groupBy(*ORIGIN)
            .agg(F.min("text").alias("text"))
            .join(keyed_df.hint("merge"), ORIGIN)
            .drop(*ORIGIN)
        )

    def between_ids(self, edges: DataFrame) -> DataFrame:
        """Map both endpoints of each edge to the node's smallest document id and materialize the result."""
        for endpoint in ("node", "root"):
            edges = edges.join(
                self._merged("node", "doc_id").toDF(endpoint, f"{endpoint}_id"),
                endpoint,
            )
        return materialize(edges.select("node_id", "root_id").toDF("node", "root"))

    def link_copies(self, sketches: DataFrame) -> DataFrame:
        """Materialize an edge to each node's smallest document id from each of its other document ids."""
        canonical_ids = self.table.select("fingerprint", col("doc_id").alias("root"))
        duplicates = sketches.join(canonical_ids, "fingerprint").filter(
            "doc_id != root"
        )
        return materialize(duplicates.select(col("doc_id").alias("node"), "root"))

    def _merged(self, *columns: str) -> DataFrame:
        """Select columns with a sort-merge join hint, since broadcasts stay in executor memory long after use."""
        return self.table.select(*columns).hint("merge")


def _compute_sketches(texts: pa.Array, width: int, index: HammingIndex) -> pa.Array:
    shingles = shingle_sets(texts, width)
    fingerprints = [
        hashlib.sha256(shingles.hashes[start:end]).digest()[:16]
        for start, end in pairwise(shingles.offsets)
    ]
    fields = [
        pa.array(shingles.sizes),
        pa.array(fingerprints, pa.binary()),
        pack_rows(index.sign(shingles)),
    ]
    return pa.StructArray.from_arrays(
        fields, ["n_shingles", "fingerprint", "signature"]
    )


def _find_shared_keys(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Return the postings for index keys shared by multiple nodes, with each key's smallest node as ``leader``."""
    # Repartition first: the materialized signatures are small, but each one explodes into many rows.
    repartitioned_df = nodes.repartition(shuffle_partitions(nodes.sparkSession), "node")
    postings = repartitioned_df.select(
        "node", "n_shingles", explode(index.keys("signature")).alias("key")
    )
    buckets = postings.groupBy("key").agg(
        F.min("node").alias("leader"), count("*").alias("n_nodes")
    )
    return materialize(
        postings.join(materialize(buckets.filter("n_nodes > 1").drop("n_nodes")), "key")
    )


def _find_unlinkable_nodes(
    nodes: _Nodes,
    skewed_nodes: DataFrame,
    postings: DataFrame,
    width: int,
    index: HammingIndex,
) -> DataFrame:
    """Return the ``skewed_nodes`` that have too many unshared shingles to match any other node.

    This filter is exact and runs in linear time. It prunes the oversized buckets of texts that share only boilerplate.
    """
    skewed_keys = materialize(
        postings.join(skewed_nodes, "node").select("key").distinct()
    )
    candidate_nodes = postings.join(skewed_keys, "key").select("node").distinct()

    def list_shingles(texts: pa.Array) -> pa.Array:
        shingles = shingle_sets(texts, width)
        return pa.ListArray.from_arrays(
            shingles.offsets.astype("int32"), shingles.hashes.view("int64")
        )

    shingles_df = nodes.with_texts(candidate_nodes).withColumn(
        "set", make_text_udf(list_shingles, "array<long>")("text")
    )
    nodes_by_shingle = shingles_df.select(
        "node", explode_outer("set").alias("shingle")
    ).groupBy("shingle")
    unshared_counts = (
        nodes_by_shingle.agg(F.min("node").alias("node"), count("*").alias("n"))
        .filter("n = 1")
        .groupBy("node")
        .count()
    )
    set_sizes = (
        postings.join(skewed_nodes, "node")
        .groupBy("node")
        .agg(F.max("n_shingles").alias("size"))
    )
    stats_df = set_sizes.join(unshared_counts, "node")
    return stats_df.filter(
        ~index.accepts(col("size") - col("count"), col("size"))
    ).select("node")


def _link(
    nodes: _Nodes, visits: DataFrame, width: int, index: HammingIndex
) -> DataFrame:
    """Shuffle each node's text to the tiles assigned in ``visits`` and materialize the edges found in each tile."""
    assignments = visits.groupBy("node").agg(
        collect_set(struct("tile", "side")).alias("visits")
    )
    tiles = nodes.with_texts(assignments).select("node", "text", inline("visits"))
    tiles = tiles.repartition(shuffle_partitions(visits.sparkSession), "tile").groupBy(
        "tile"
    )
    return materialize(
        tiles.applyInArrow(lambda tile: link_tile(tile, width, index), EDGE_SCHEMA)
    )
