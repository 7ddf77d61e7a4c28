"""DuckDB SQL equivalents of the ID mapping, pair and rating queries."""

from earshot.plans.inputs_sql import DICTIONARY, SPLITS, build_listen_counts_sql

ITEM_UNIVERSE = f"WITH {DICTIONARY} SELECT recording_msid FROM dictionary"

ITEM_DICTIONARY = f"WITH {DICTIONARY} SELECT * FROM dictionary"

USER_DICTIONARY = f"""
WITH {SPLITS}
SELECT DISTINCT user_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx FROM train
"""

ENCODE_ITEMS = f"""
WITH {DICTIONARY}
SELECT user_id, recording_msid, ts, recording_intid FROM interactions_train LEFT JOIN dictionary USING (recording_msid)
"""

DISTINCT_PAIRS = f"SELECT user_id, recording_msid FROM ({build_listen_counts_sql('interactions_test')})"

PAIR_UNIVERSE = f"""
WITH {SPLITS}, {DICTIONARY}
SELECT DISTINCT user_id, recording_intid FROM listens LEFT JOIN dictionary USING (recording_msid)
"""

INTERACTION_COUNTS = build_listen_counts_sql("interactions_train")

LISTEN_COUNTS = f"""
WITH {SPLITS}, {DICTIONARY}
SELECT split_name, user_id, recording_intid, listen_count FROM ratings JOIN dictionary USING (recording_msid)
"""

INTERACTION_MATRIX = f"""
WITH {SPLITS}, {DICTIONARY}
SELECT dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx, recording_intid, user_id, listen_count,
    (SELECT count(DISTINCT user_id) FROM train) AS n_users,
    (SELECT count(*) FROM dictionary) AS n_recordings
FROM train JOIN dictionary USING (recording_msid)
"""

USER_TOP_ITEMS = f"""
SELECT *, rank() OVER (PARTITION BY user_id ORDER BY listen_count DESC)::INT AS recording_rank
FROM ({INTERACTION_COUNTS})
QUALIFY recording_rank <= 100
"""

USER_TOP_RECORDINGS = f"""
WITH {SPLITS}
SELECT *, rank() OVER (PARTITION BY split_name, user_id ORDER BY listen_count DESC)::INT AS recording_rank
FROM held_out
QUALIFY recording_rank <= 100
"""
