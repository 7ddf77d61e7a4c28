"""Streaming null and duplicate audits, aggregated by arrival date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from earshot.columns import LISTEN_KEY_COLUMNS
from earshot.operators.audit import is_incomplete
from earshot.sources.store import Commit
from earshot.streaming.feed import deduplicate_stream, start_store_writer

LATE_AFTER_HOURS = 24

COUNT_COLUMNS = ["n_rows", "null_rows", "duplicate_rows", "late_rows", "future_rows"]
AUDIT_SCHEMA = ", ".join(
    ["received_day date", *(f"{name} long" for name in COUNT_COLUMNS)]
)


def start_daily_audit(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``audit`` with counts of incomplete, duplicate, late and future-dated rows per arrival date.

    A listen's earliest arrival is the original, even if it is processed after a later duplicate.
    The state therefore counts duplicates within each day and tracks each listen's arrival dates.
    The few listens received on several days then add one duplicate to each day except the earliest.
    Each micro-batch applies only its own delta, to tables with one row per day.
    """
    arrivals_df = feed.withColumn("received_day", col("received_at").cast("date"))
    late_cutoff = col("received_at") - make_dt_interval(hours=lit(LATE_AFTER_HOURS))
    indicators_df = arrivals_df.select(
        "received_day",
        lit(1).alias("n_rows"),
        _indicator(is_incomplete()).alias("null_rows"),
        lit(1).alias("duplicate_rows"),
        _indicator(col("ts") < late_cutoff).alias("late_rows"),
        _indicator(col("ts") > col("received_at")).alias("future_rows"),
    )
    # Only one streaming aggregation is allowed here, so day and listen groups share it, each with the other's key null.
    is_day_row = col("for_day")
    deduplicated_df = deduplicate_stream(
        arrivals_df.select(*LISTEN_KEY_COLUMNS, "received_day")
    )
    first_arrivals_df = deduplicated_df.withColumn(
        "for_day", explode(lit([True, False]))
    ).select(
        when(is_day_row, col("received_day")).alias("received_day"),
        when(is_day_row, -1).alias("duplicate_rows"),
        when(~is_day_row, struct(*LISTEN_KEY_COLUMNS)).alias("listen"),
        when(
            ~is_day_row, struct("received_day", current_timestamp().alias("batch"))
        ).alias("came_on"),
    )
    grouped = indicators_df.unionByName(
        first_arrivals_df, allowMissingColumns=True
    ).groupBy("received_day", "listen")
    state_df = grouped.agg(
        *_sum_counts(), sort_array(collect_set("came_on")).alias("days")
    )
    # In a streaming query, current_timestamp() identifies the micro-batch and is stable across replays.
    previous_days = F.filter("days", lambda day: day["batch"] != current_timestamp())
    updates_df = state_df.filter(isnull("listen") | (size("days") > 1)).withColumn(
        "known_days", previous_days
    )
    return start_store_writer(updates_df, output, _update_audit, every)


def _update_audit(changed: DataFrame, commit: Commit) -> None:
    def build_duplicate_deltas(days_col: str, sign: int) -> DataFrame:
        day = explode(F.slice(col(days_col)["received_day"], 2, size(days_col))).alias(
            "received_day"
        )
        return changed.filter(isnotnull("listen")).select(
            day, lit(sign).alias("duplicate_rows")
        )

    previous_df = commit.store.read_or_empty(
        "across_days", "received_day date, duplicate_rows long"
    )
    combined_df = previous_df.union(build_duplicate_deltas("days", 1)).union(
        build_duplicate_deltas("known_days", -1)
    )
    cross_day_df = commit.replace(
        "across_days",
        combined_df.groupBy("received_day").sum().toDF(*previous_df.columns),
    )
    commit.upsert(
        "within_days",
        changed.filter(isnull("listen")).select("received_day", *COUNT_COLUMNS),
        ["received_day"],
    )
    counts_df = commit.read("within_days", ["received_day"]).unionByName(
        cross_day_df, allowMissingColumns=True
    )
    commit.replace("audit", counts_df.groupBy("received_day").agg(*_sum_counts()))


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]
