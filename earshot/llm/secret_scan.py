"""Finding and masking secrets, with built-in functions only.

Broad patterns propose candidates, and a random forest trained on labelled findings removes the false
ones. All of a document's candidates are judged within its own row, so nothing is shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    floor,
    get,
    inline_outer,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from earshot.llm.expressions import bind, coalesce_text, temp_column_name
from earshot.llm.forest import Forest, fit_forest
from earshot.llm.frames import bounded_sample
from earshot.llm.secret_features import CANDIDATE_PATTERN, candidate_features
from earshot.sources.scratch import materialize, scratch_scope

MASK = "[SECRET]"


@dataclass(frozen=True)
class SecretScanner:
    """Takes a candidate for a secret if at least the share ``threshold`` of the forest's trees do.

    Rows are scanned one by one and whole, so ids, repeated rows and other columns play no part. Null and
    empty texts hold no candidates, a null path is an unknown one, and no rows give no rows.
    """

    forest: Forest
    threshold: float = 0.5

    def findings(self, documents: DataFrame, path: str | None = None) -> DataFrame:
        """List every candidate: ``doc_id``, ``start`` (in characters, from 0), ``length``, ``score``, ``is_secret``.

        ``path`` names the column with each document's file path or URL. No secret is copied into the result.
        """

        def place(gaps: Column, judged: Column) -> Column:
            strides = transform(
                judged, lambda each, at: F.length(gaps[at]) + F.length(each["value"])
            )
            return zip_with(judged, _prefix_sums(strides), _build_finding)

        found = documents.select(
            "doc_id", inline_outer(self._scan(path, place))
        ).filter(col("score").isNotNull())
        return found.withColumn("is_secret", col("score") >= self.threshold)

    def redact(
        self, documents: DataFrame, path: str | None = None, mask: str = MASK
    ) -> DataFrame:
        """Put ``mask`` in the place of each secret in ``text``, leave all else as it is, and add ``n_secrets``."""

        def is_secret(judged: Column) -> Column:
            return judged["score"] >= self.threshold

        def rebuild(gaps: Column, judged: Column) -> Column:
            shown = transform(
                judged,
                lambda each: when(is_secret(each), mask).otherwise(each["value"]),
            )
            text = concat_ws(
                "", zip_with(gaps, shown, lambda gap, value: concat_ws("", gap, value))
            )
            return struct(
                text.alias("text"), size(F.filter(judged, is_secret)).alias("n_secrets")
            )

        name = temp_column_name("redacted")
        outputs = {
            "text": coalesce(col(name)["text"], "text"),
            "n_secrets": coalesce(col(name)["n_secrets"], lit(0)),
        }
        return (
            documents.withColumn(name, self._scan(path, rebuild))
            .withColumns(outputs)
            .drop(name)
        )

    def _scan(
        self, path: str | None, finish: Callable[[Column, Column], Column]
    ) -> Column:
        """Call ``finish`` with the gaps around a text's candidates and with their values and scores. Null if none."""
        text = coalesce_text("text")
        location = lit("") if path is None else col(path).cast("string")

        def judge(values: Column, gaps: Column) -> Column:
            def judged(value: Column, at: Column) -> Column:
                score = bind(
                    candidate_features(value, gaps[at], gaps[at + 1], location),
                    self.forest.share_of_votes,
                )
                return struct(value.alias("value"), score.alias("score"))

            return bind(
                transform(values, judged), lambda all_judged: finish(gaps, all_judged)
            )

        return bind(
            regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0),
            lambda values: when(
                size(values) > 0,
                bind(split(text, CANDIDATE_PATTERN), lambda gaps: judge(values, gaps)),
            ),
        )


def fit_scanner(
    findings: DataFrame,
    n_trees: int = 15,
    max_depth: int = 8,
    max_findings: int = 100_000,
    seed: int = 42,
) -> SecretScanner:
    """Train on a sample of at most ``max_findings`` labelled findings.

    A finding has a ``value``, the text ``before`` and ``after`` it, a ``path`` and the label ``is_secret``.
    Those without a label are ignored. Without any, nothing is known to be false and every candidate stays.
    """
    parts = ["value", "before", "after", "path"]
    labelled = findings.select(
        *parts, col("is_secret").cast("int").alias("label")
    ).dropna(subset="label")
    with scratch_scope(findings.sparkSession):
        sample = materialize(bounded_sample(labelled, max_findings, seed))
        described = sample.select(
            "label", candidate_features(*map(col, parts)).alias("features")
        )
        examples = materialize(described.select("label", "features.*"))
        return SecretScanner(
            Forest((1,))
            if examples.isEmpty()
            else fit_forest(examples, n_trees, max_depth, seed)
        )


def _build_finding(judged: Column, end: Column) -> Column:
    length = F.length(judged["value"])
    return struct(
        (end - length).alias("start"),
        length.alias("length"),
        judged["score"].alias("score"),
    )


def _prefix_sums(numbers: Column) -> Column:
    """Sum each prefix of an array in log n sweeps, each of which adds the total from twice as far back."""

    def sweep(totals: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return transform(
            totals, lambda total, at: total + coalesce(get(totals, at - reach), lit(0))
        )

    return bind(
        numbers,
        lambda own: aggregate(sequence(lit(0), floor(log2(size(own)))), own, sweep),
    )
