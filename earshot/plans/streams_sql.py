"""DuckDB SQL that computes the final result of each streaming query as a batch over the full feed."""

from earshot.plans.inputs_sql import (
    DICTIONARY,
    LATEST_LISTS,
    build_popularity_cte,
    build_listen_counts_sql,
)

STREAM_DEDUP_LISTENS = (
    "SELECT DISTINCT user_id, recording_msid, ts FROM interactions_feed"
)

STREAM_ENCODE_LISTENS = f"""
WITH {DICTIONARY}
SELECT user_id, recording_msid, ts, received_at, recording_intid
FROM interactions_feed LEFT JOIN dictionary USING (recording_msid)
"""

STREAM_LISTEN_COUNTS = """
SELECT user_id, recording_msid, count(*) AS listen_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM interactions_feed
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
GROUP BY ALL
"""

STREAM_DAILY_AUDIT = """
WITH arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, recording_msid, ts ORDER BY received_at) AS copy_no
    FROM interactions_feed
)
SELECT received_at::DATE AS received_day, count(*) AS n_rows,
    count(*) FILTER (user_id IS NULL OR recording_msid IS NULL OR ts IS NULL) AS null_rows,
    count(*) FILTER (copy_no > 1) AS duplicate_rows,
    count(*) FILTER (ts < received_at - INTERVAL 24 HOURS) AS late_rows,
    count(*) FILTER (ts > received_at) AS future_rows
FROM arrivals
GROUP BY ALL
"""

STREAM_POPULARITY_LIST = f"""
WITH both_logs AS (
    SELECT user_id, recording_msid FROM interactions_train
    UNION ALL
    SELECT user_id, recording_msid FROM interactions_feed
),
ratings AS ({build_listen_counts_sql("both_logs")}),
{build_popularity_cte("ratings")}
SELECT * EXCLUDE (beta) FROM chart WHERE list_pos <= 100
"""

STREAM_DAILY_POPULARITY = """
WITH plays AS (
    SELECT ts::DATE AS listen_day, recording_msid, count(*) AS listens, count(DISTINCT user_id) AS listeners,
        listens / (listeners + 1024) AS score
    FROM interactions_feed
    WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
        AND ts BETWEEN received_at - INTERVAL 168 HOURS AND received_at
    GROUP BY listen_day, recording_msid
)
SELECT listen_day, row_number() OVER (PARTITION BY listen_day ORDER BY score DESC, recording_msid)::INT AS list_pos,
    recording_msid, listens, listeners, score
FROM plays
QUALIFY list_pos <= 100
"""

STREAM_LIST_PRECISION = f"""
WITH {LATEST_LISTS},
relevant AS ({build_listen_counts_sql("interactions_feed")}),
hits AS (SELECT model_name, user_id, h FROM entries JOIN relevant USING (user_id, recording_msid) WHERE h <= 100)
SELECT model_name, count(DISTINCT user_id) AS n_users, count(h) AS n_hits, n_hits / (100 * n_users) AS precision_at_100
FROM newest SEMI JOIN relevant USING (user_id) LEFT JOIN hits USING (model_name, user_id)
GROUP BY model_name
"""
