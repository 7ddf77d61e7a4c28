"""Pipeline that converts raw documents into token ids for a training data mix.

Each stage takes a Spark session, the output of the previous stage, and the data directory. Every stage
except the last preserves the documents schema. To run the full pipeline:

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from earshot.llm.near_duplicates import drop_near_duplicates
from earshot.llm.queries import build_standard_mix
from earshot.llm.secret_scan import fit_scanner
from earshot.llm.starter_findings import generate_synthetic_findings
from earshot.llm.tables import DOCUMENTS_SCHEMA, CorpusFolder
from earshot.llm.tokenization import encode_pieces
from earshot.llm.toxicity import drop_toxic, fit_toxicity
from earshot.session import build_session
from earshot.sources import files
from earshot.sources.scratch import (
    keep,
    materialize,
    release,
    scratch_scope,
    write_table,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a weakly supervised classifier. Null and empty texts are kept."""
    model = fit_toxicity(docs, CorpusFolder(spark, sf_dir).training_labels("toxic"))
    return drop_toxic(docs.select(*DOCUMENTS_SCHEMA.names), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, similarity 0.8). Texts with no words are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENTS_SCHEMA.names))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets confirmed by the random forest and update ``n_chars``. No documents are dropped."""
    redacted_df = fit_scanner(generate_synthetic_findings(spark)).redact(
        docs, path="source"
    )
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENTS_SCHEMA.names)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the standard mix. Texts with no words are dropped."""
    return build_standard_mix(docs).copies().select(*DOCUMENTS_SCHEMA.names)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, with a round-trip decoding check. Null texts have no tokens."""
    return encode_pieces(docs).select(
        "doc_id", "lang", "source", "n_tokens", "round_trip", "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = CorpusFolder(spark, sf_dir).documents()
    for _, stage in STAGES:
        with scratch_scope(spark):
            previous_docs, docs = docs, keep(materialize(stage(spark, docs, sf_dir)))
        release(previous_docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args(argv)
    spark = build_session()
    files.require_absent(spark, args.output)
    with scratch_scope(spark):
        write_table(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
