"""Corpus table schemas and readers, and the train/holdout split of labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import ArrayType, DoubleType, StructType

from earshot.sources.tables import DataFolder

DOCUMENTS_SCHEMA = (
    StructType()
    .add("doc_id", "long")
    .add("text", "string")
    .add("lang", "string")
    .add("source", "string")
    .add("n_chars", "long")
)
EMBEDDINGS_SCHEMA = (
    StructType().add("vec_id", "long").add("embedding", ArrayType(DoubleType()))
)
PAGES_SCHEMA = (
    StructType().add("page_id", "long").add("url", "string").add("html", "string")
)

N_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold (one in five). False for a null ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


class CorpusFolder(DataFolder):
    """A data folder that holds a corpus. Each table is projected to its standard schema on read."""

    def documents(self) -> DataFrame:
        """Read the document texts, with their language and source."""
        return self._scan("documents", DOCUMENTS_SCHEMA)

    def embeddings(self) -> DataFrame:
        """Read the embeddings used for vector search."""
        return self._scan("embeddings", EMBEDDINGS_SCHEMA)

    def pages(self) -> DataFrame:
        """Read the raw web pages."""
        return self._scan("pages", PAGES_SCHEMA)

    def training_labels(self, name: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` (0 or 1) for the label column ``name``, excluding held-out documents."""
        labels = self._scan(
            "labels", StructType().add("doc_id", "long").add(name, "integer")
        ).toDF("doc_id", "label")
        return labels.filter(
            col("doc_id").isNotNull() & col("label").isin(0, 1) & ~is_held_out()
        )

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        table = self.spark.read.parquet(self.path(name))
        return table.select(*[col(field.name).cast(field.dataType) for field in schema])
