"""Column expressions for factor vectors stored as arrays."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    forall,
    from_json,
    lit,
    size,
    sqrt,
    zip_with,
)

# Dot products up to this length are unrolled so they stay in whole-stage codegen.
MAX_UNROLLED_LENGTH = 64


def is_valid_vector(vector_col: str, length: int) -> Column:
    """Check whether a vector contains exactly ``length`` finite numbers. The result is never null."""
    all_finite = forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return coalesce((size(vector_col) == length) & all_finite, lit(False))


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns in double precision, summing in index order."""
    if length <= MAX_UNROLLED_LENGTH:
        terms = [
            f"double(get({left}, {index})) * double(get({right}, {index}))"
            for index in range(length)
        ]
        return expr(" + ".join(["0D", *terms]))
    products = zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector_col: str, length: int) -> Column:
    """Compute the Euclidean (L2) norm of an array column."""
    return sqrt(dot(vector_col, vector_col, length))


def elementwise(sql_template: str, length: int) -> Column:
    """Build a codegen-friendly array expression by substituting each index for ``{i}`` in ``sql_template``."""
    return expr(
        f"array({', '.join(sql_template.format(i=index) for index in range(length))})"
    )


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a numeric array literal, sending the values in one JVM call instead of one per element as ``lit`` does."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
