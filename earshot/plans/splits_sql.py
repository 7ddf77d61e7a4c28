"""DuckDB SQL equivalents of the split queries."""

from earshot.plans.inputs_sql import (
    DICTIONARY,
    SPLITS,
    USER_SPLIT_AGGREGATES,
    build_split_cte,
)

SPLIT_TRAIN = f"WITH {SPLITS} SELECT * EXCLUDE (split_name) FROM listens WHERE split_name = 'train'"

SPLIT_VALIDATION = (
    f"WITH {SPLITS} SELECT * EXCLUDE (split_name) FROM listens WHERE split_name = 'val'"
)

PREPARE_SPLITS = f"""
WITH {SPLITS}, {DICTIONARY}
SELECT listens.*, recording_intid FROM listens LEFT JOIN dictionary USING (recording_msid)
"""

WRITE_SPLITS = f"""
WITH {SPLITS}, {DICTIONARY}
SELECT table_name, count(*) AS n_rows
FROM (SELECT split_name AS table_name FROM listens UNION ALL SELECT 'recording_map' FROM dictionary)
GROUP BY ALL
"""

PREPARE_SPLITS_DEDUPLICATED = f"""
WITH distinct_listens AS (SELECT user_id, recording_msid, ts, count(*) AS n FROM interactions_train GROUP BY ALL),
{build_split_cte("distinct_listens")}
SELECT user_id, sum(n - 1)::BIGINT AS n_removed, {USER_SPLIT_AGGREGATES}
FROM split
GROUP BY user_id
"""

SPLIT_PROFILE = f"""
WITH {SPLITS},
sized AS (
    SELECT *,
        count(*) OVER (PARTITION BY split_name, user_id) AS user_listens,
        count(*) OVER (PARTITION BY split_name, recording_msid) AS recording_listens
    FROM identified
)
SELECT split_name, count(*) AS n_listens,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT recording_msid) AS n_recordings,
    count(DISTINCT (user_id, recording_msid)) AS n_pairs,
    n_pairs / (n_users * n_recordings) AS density,
    max(user_listens) AS max_user_listens,
    max(recording_listens) AS max_recording_listens
FROM sized
GROUP BY split_name
"""

SPLIT_LEAKAGE_AUDIT = f"""
WITH {SPLITS},
trained AS (SELECT DISTINCT user_id, recording_msid, ts FROM identified WHERE split_name = 'train'),
cuts AS (SELECT user_id, max(ts) AS cut FROM trained GROUP BY user_id)
SELECT split_name, count(*) AS n_listens,
    count(trained.user_id) AS copied_rows,
    count(*) FILTER (held.ts < cut) AS early_rows,
    count(*) FILTER (held.ts = cut) AS tied_rows
FROM identified AS held
LEFT JOIN cuts ON held.user_id = cuts.user_id
LEFT JOIN trained ON held.user_id = trained.user_id
    AND held.recording_msid = trained.recording_msid
    AND held.ts IS NOT DISTINCT FROM trained.ts
WHERE split_name <> 'train'
GROUP BY split_name
"""

COLD_START_REPORT = f"""
WITH {SPLITS},
kinds AS (
    SELECT *,
        user_id IN (SELECT user_id FROM train) AS warm_user,
        recording_msid IN (SELECT recording_msid FROM train) AS warm_recording,
        EXISTS (FROM train WHERE user_id = held_out.user_id AND recording_msid = held_out.recording_msid) AS heard
    FROM held_out
),
totals AS (
    SELECT split_name,
        CASE
            WHEN heard THEN 'heard'
            WHEN warm_user AND warm_recording THEN 'new_pair'
            WHEN warm_recording THEN 'cold_user'
            WHEN warm_user THEN 'cold_recording'
            ELSE 'cold_both'
        END AS pair_kind,
        count(*) AS n_pairs, sum(listen_count)::BIGINT AS n_listens, count(DISTINCT user_id) AS n_users
    FROM kinds
    GROUP BY ALL
)
SELECT *, n_pairs / sum(n_pairs) OVER (PARTITION BY split_name) AS pair_share FROM totals
"""
