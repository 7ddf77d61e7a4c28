"""DuckDB reference SQL that recomputes the final state of each maintained table from scratch."""

from earshot.plans.inputs_sql import DICTIONARY, USER_SPLIT_AGGREGATES, build_split_cte

_BOTH_LOGS = """
both_logs AS (
    SELECT user_id, recording_msid, ts, NULL::TIMESTAMP AS received_at FROM interactions_train
    UNION ALL
    SELECT user_id, recording_msid, ts, received_at FROM interactions_feed
)"""

HISTORY_MERGE = f"""
WITH {_BOTH_LOGS}
SELECT user_id, recording_msid, ts, NULL::TIMESTAMP AS added_at FROM interactions_train
UNION ALL
SELECT user_id, recording_msid, ts, min(received_at) FROM both_logs GROUP BY ALL HAVING count(received_at) = count(*)
"""

LISTEN_COUNTS_UPSERT = f"""
WITH {_BOTH_LOGS}
SELECT user_id, recording_msid, count(*) AS listen_count, count(received_at) AS added_count, max(ts) AS last_ts
FROM both_logs
WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
GROUP BY ALL
"""

DICTIONARY_EXTEND = f"""
WITH {DICTIONARY},
unknown AS (
    SELECT recording_msid FROM interactions_feed WHERE recording_msid IS NOT NULL
    EXCEPT
    SELECT recording_msid FROM dictionary
)
SELECT *, false AS is_new FROM dictionary
UNION ALL
SELECT recording_msid, (SELECT count(*) FROM dictionary) + row_number() OVER (ORDER BY recording_msid) - 1, true
FROM unknown
"""

SPLITS_REFRESH = f"""
WITH {_BOTH_LOGS}, {build_split_cte("both_logs")}
SELECT user_id, count(received_at) AS n_added, {USER_SPLIT_AGGREGATES}
FROM split
GROUP BY user_id
"""
