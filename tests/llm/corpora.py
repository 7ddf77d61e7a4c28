"""Builders for small test corpora. All texts, insults and credentials in them are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import make_df

TEXTS_SCHEMA = "doc_id long, text string"

# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "key",
    "weight",
    "node",
    "root",
    "label",
    "score",
    "kept",
    "count",
    "size",
    "x",
    "a.b",
]

SYLLABLES = [consonant + vowel for consonant in "bdgklmnprstz" for vowel in "aeiouö"]


def words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words):
    """Generate sentences of random synthetic words, a few sentences per line."""
    rng, parts = random.Random(seed), []
    for i in range(1, n_words + 1):
        separator = (
            ".\n" if i % 36 == 0 else ". " if i % 9 == 0 or i == n_words else " "
        )
        parts.append("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + separator)
    return "".join(parts).strip()


def replace_words(text, seed, n_edits, replacements=None):
    """Replace ``n_edits`` random words with generated tokens, or with words from ``replacements`` if given."""
    rng, tokens = random.Random(seed), words(text)
    for i, position in enumerate(rng.sample(range(len(tokens)), n_edits)):
        tokens[position] = (
            rng.choice(replacements) if replacements else f"edit{seed}x{i}"
        )
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "É é x y 😀 \x00",
    "a\r\n\r\nb\n",
    prose(0, 60_000),
]


def add_conflicting_columns(documents):
    """Add columns whose names could collide with an operator's internal columns."""
    return documents.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def assert_conflicting_columns_preserved(row, *output_columns):
    """Assert that the added columns, except ``output_columns``, are unchanged and no internal columns leak."""
    assert all(
        row[name] == "mine"
        for name in CONFLICTING_COLUMNS
        if name not in output_columns
    )
    assert not [name for name in row.asDict() if name.startswith("_")]


def make_corpus_df(spark, texts):
    """Build a corpus DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, enumerate(texts), TEXTS_SCHEMA)


def write_corpus(root, documents=(), labels=(), embeddings=()):
    """Write the corpus tables as Parquet from tuples. Each table gets an extra ``score`` column."""
    string, int64 = pa.string(), pa.int64()
    tables = {
        "documents": (
            documents,
            {
                "doc_id": int64,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": int64,
            },
        ),
        "labels": (
            labels,
            {"doc_id": int64, "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "embeddings": (
            embeddings,
            {"vec_id": int64, "embedding": pa.list_(pa.float32())},
        ),
    }
    for name, (rows, types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows],
            pa.schema(types | {"score": string}),
        )
        pq.write_table(table, Path(root, f"{name}.parquet"))
    return str(root)


def read_rows(data_dir, table_name):
    """Read a table from a corpus directory as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
