"""DuckDB reference SQL for the audit queries."""

READ_TABLE = "SELECT user_id, recording_msid, ts FROM interactions_train"

NULL_AUDIT = "UNION ALL".join(
    f"""
SELECT '{log_name}' AS log_name, count(*) AS n_rows,
    count(*) FILTER (user_id IS NULL OR recording_msid IS NULL OR ts IS NULL) AS null_rows,
    count(*) - count(user_id) AS null_users,
    count(*) - count(recording_msid) AS null_recordings,
    count(*) - count(ts) AS null_times
FROM {log_name}
"""
    for log_name in (
        "interactions_train",
        "interactions_train_small",
        "interactions_test",
    )
)

DUPLICATE_SURPLUS = """
SELECT user_id, recording_msid, ts, count(*) - 1 AS surplus
FROM interactions_train_small
GROUP BY ALL
HAVING count(*) > 1
"""

DUPLICATE_AUDIT = (
    f"SELECT sum(surplus)::BIGINT AS total_duplicates FROM ({DUPLICATE_SURPLUS})"
)

DUPLICATE_GROUPS = """
SELECT user_id, recording_msid, ts, count(*) AS n_copies, count(*) - 1 AS surplus
FROM interactions_train
GROUP BY ALL
HAVING count(*) > 1
"""

DUPLICATE_TOTAL = (
    f"SELECT sum(surplus)::BIGINT AS total_duplicates FROM ({DUPLICATE_GROUPS})"
)

DEDUP_ROWS = (
    "SELECT DISTINCT user_id, recording_msid, ts, received_at FROM interactions_feed"
)

DEDUP_HISTORY = "SELECT DISTINCT user_id, recording_msid, ts FROM interactions_train"

INGEST_WITH_QUARANTINE = """
WITH logs AS (
    SELECT 'interactions_train' AS log_name, user_id, recording_msid, ts FROM interactions_train
    UNION ALL
    SELECT 'interactions_test', user_id, recording_msid, ts FROM interactions_test
)
SELECT *,
    CASE
        WHEN user_id IS NULL THEN 'null_user'
        WHEN recording_msid IS NULL THEN 'null_recording'
        WHEN ts IS NULL THEN 'null_time'
        WHEN row_number() OVER (PARTITION BY log_name, user_id, recording_msid, ts) = 1 THEN 'accepted'
        ELSE 'duplicate'
    END AS verdict
FROM logs
"""
