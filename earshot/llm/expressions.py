"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    size,
    transform,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def coalesce_text(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """Return the words in a text as an array, which is empty if the text is null."""
    return regexp_extract_all(coalesce_text(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 if the text is null."""
    return size(extract_words(text)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    With a plain column, the optimizer may inline the expression into a higher-order array function,
    which then re-evaluates it for every element.
    """
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().int % 10**12}"
