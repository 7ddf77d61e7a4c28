"""The damped-popularity baseline: one list for all users, ranked by listens / (listeners + beta).

The score rewards recordings that their listeners replay. ``beta`` is a pseudo-count added to the
number of listeners, which penalizes recordings that only a few users play on repeat.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    desc,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    trunc,
    unix_date,
)

from earshot.columns import LIST_LENGTH, PAIR_KEY_COLUMNS, item_column
from earshot.functions.vectors import constant_array
from earshot.operators.evaluation import match_lists
from earshot.operators.ordering import add_row_numbers, top_k_by_score, top_k_per_group
from earshot.operators.ratings import count_listens
from earshot.operators.skew import join_skew_aware
from earshot.sources.scratch import materialize

# Damping values for the parameter sweep: 2, 4, ..., 4096.
BETAS = tuple(2**power for power in range(1, 13))
DEFAULT_BETA = 1024

# Number of ranks covered by one row when searching for a user's unseen recordings.
PAGE_SIZE = 1024


def count_plays(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each recording's ``listens`` and distinct ``listeners``. Neither depends on beta."""
    aggregates = F.sum("listen_count").alias("listens"), count("*").alias("listeners")
    return ratings.groupBy(*by, item_column(ratings)).agg(*aggregates)


def with_score(play_counts: DataFrame, beta: Column | int = DEFAULT_BETA) -> DataFrame:
    """Add the damped ``score`` to the output of ``count_plays``."""
    return play_counts.withColumn("score", col("listens") / (col("listeners") + beta))


def rank_catalog(ratings: DataFrame, beta: int = DEFAULT_BETA) -> DataFrame:
    """Score every recording and add its 1-based global rank as ``list_pos``."""
    scored = with_score(count_plays(ratings), beta)
    return add_row_numbers(
        scored, [desc("score"), item_column(ratings)], "list_pos", start=1
    )


def build_popular_lists(
    ratings: DataFrame, betas: Sequence[int] = (DEFAULT_BETA,), k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` recordings for each beta in a single pass over the ratings."""
    return build_lists_from_plays(count_plays(ratings), betas, k)


def build_lists_from_plays(
    play_counts: DataFrame, betas: Sequence[int] = (DEFAULT_BETA,), k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` recordings for each beta from the output of ``count_plays``."""
    scored = with_score(
        play_counts.withColumn("beta", _explode_betas(betas)), col("beta")
    )
    columns = [
        "beta",
        "list_pos",
        item_column(play_counts),
        "listens",
        "listeners",
        "score",
    ]
    return top_k_by_score(scored, k, by=["beta"]).select(*columns)


def match_popular(
    lists: DataFrame,
    relevant: DataFrame,
    betas: Sequence[int] = (DEFAULT_BETA,),
    by: Sequence[str] = (),
) -> DataFrame:
    """Find the hit positions in each beta's list for every user in ``relevant``, using one shuffle.

    The broadcast side is the output of ``build_popular_lists``: at most ``k`` recordings per beta.
    """
    item_col = item_column(lists)
    item_positions = lists.groupBy(item_col).agg(
        map_from_entries(collect_list(struct("beta", "list_pos"))).alias("places")
    )
    per_user = (
        relevant.join(broadcast(item_positions), item_col, "left")
        .groupBy(*by, "user_id")
        .agg(count("*").alias("n_relevant"), collect_list("places").alias("listed"))
    )
    hits = sort_array(
        array_compact(
            transform("listed", lambda position_by_beta: position_by_beta[col("beta")])
        )
    )
    return per_user.withColumn("beta", _explode_betas(betas)).select(
        "beta", *by, "user_id", "n_relevant", hits.alias("hits")
    )


def recommend_popular_unseen(
    ratings: DataFrame, users: DataFrame, beta: int = DEFAULT_BETA, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend to each user in ``users`` the ``k`` most popular recordings they have no rating for.

    For a user who has rated h recordings, the top ``k`` unseen ones lie within the first k + h ranks.
    Only those ranks are scanned, page by page, so the cost is linear in the ratings and the output,
    and a heavy listener's pages are distributed across tasks.
    """
    item_col = item_column(ratings)
    ranking = rank_catalog(ratings, beta).select(
        col("list_pos").alias("place"), item_col, "score"
    )
    seen_by_page = (
        join_skew_aware(
            ratings.select("user_id", item_col), ranking.drop("score"), item_col
        )
        .groupBy(
            "user_id",
            (col("place") - (col("place") - 1) % PAGE_SIZE).alias("page_start"),
        )
        .agg(collect_list("place").alias("heard"))
    )
    pages = (
        users.join(ratings.groupBy("user_id").count(), "user_id", "left")
        .select("user_id", (coalesce("count", lit(0)) + k).alias("depth"))
        .withColumn("page_start", explode(sequence(lit(1), "depth", lit(PAGE_SIZE))))
    )
    page_ranks = sequence(
        "page_start", least("depth", col("page_start") + (PAGE_SIZE - 1))
    )
    unseen_ranks = F.slice(
        coalesce(array_except(page_ranks, "heard"), page_ranks), 1, k
    )
    candidates = pages.join(seen_by_page, ["user_id", "page_start"], "left").select(
        "user_id", explode(unseen_ranks).alias("place")
    )
    top_candidates = materialize(top_k_per_group(candidates, ["user_id"], ["place"], k))
    # Recommendations rarely go deep into the ranking, so the pruned ranking is usually small enough to broadcast.
    pruned_ranking = materialize(
        ranking.filter(col("place") <= top_candidates.agg(F.max("place")).scalar())
    )
    return join_skew_aware(top_candidates, pruned_ranking, "place").select(
        "user_id", "list_pos", item_col, "score"
    )


def backtest_by_month(
    log: DataFrame, beta: int = DEFAULT_BETA, k: int = LIST_LENGTH
) -> DataFrame:
    """Match each month's users against the popularity list built from all earlier months.

    Returns one row per user and ``month_start``, for every month with listens except the first.
    """
    # Represent each month by the epoch day of its first day, which unlike a Python date supports any year.
    month = unix_date(trunc(col("ts").cast("date"), "month"))
    monthly_ratings = materialize(
        count_listens(log.filter(isnotnull("ts")).withColumn("month", month), ["month"])
    )
    # This collect and the broadcast of k rows per month are bounded by the number of months, not the log size.
    months = sorted(
        row.month for row in monthly_ratings.select("month").distinct().collect()
    )
    eval_months = constant_array(months[1:], "int")
    # Among scores with the same validity interval, only the top k can appear in a list.
    candidates = top_k_by_score(
        with_score(_cumulative_plays(monthly_ratings), beta), k, by=["since", "until"]
    )
    valid_months = F.filter(
        eval_months, lambda m: (m > col("since")) & (m <= coalesce("until", m))
    )
    lists = top_k_by_score(
        candidates.withColumn("month", explode(valid_months)), k, by=["month"]
    )
    entries = broadcast(lists.select("month", "list_pos", "recording_msid"))
    results = match_lists(
        entries,
        monthly_ratings.filter(col("month") > min(months, default=0)),
        ["month"],
    )
    return results.withColumn("month_start", date_from_unix_date("month")).drop("month")


def _cumulative_plays(monthly_ratings: DataFrame) -> DataFrame:
    """Compute running totals per recording as of each month with listens (``since``), valid until the next (``until``)."""
    listens = monthly_ratings.select(
        "recording_msid", "month", "listen_count", lit(0).alias("is_first")
    )
    first_listens = monthly_ratings.groupBy(*PAIR_KEY_COLUMNS).agg(
        F.min("month").alias("month"), lit(1).alias("is_first")
    )
    recording_window = Window.partitionBy("recording_msid").orderBy("month")
    return (
        listens.unionByName(first_listens.drop("user_id"), allowMissingColumns=True)
        .groupBy("recording_msid", "month")
        .agg(
            F.sum("listen_count").alias("listens"), F.sum("is_first").alias("listeners")
        )
        .select(
            "recording_msid",
            col("month").alias("since"),
            lead("month").over(recording_window).alias("until"),
            F.sum("listens").over(recording_window).alias("listens"),
            F.sum("listeners").over(recording_window).alias("listeners"),
        )
    )


def _explode_betas(betas: Sequence[int]) -> Column:
    return explode(lit(sorted(set(betas))))
