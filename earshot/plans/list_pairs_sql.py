"""DuckDB SQL equivalents of the array export queries."""

from earshot.plans.inputs_sql import (
    DICTIONARY,
    MODEL,
    LATEST_LISTS,
    SPLITS,
    build_popularity_cte,
    build_listen_counts_sql,
)
from earshot.plans.popularity_sql import POPULAR_ITEMS

RELEVANT_SETS = f"""
SELECT user_id, list(recording_msid ORDER BY recording_msid) AS true_music
FROM ({build_listen_counts_sql("interactions_test")})
GROUP BY user_id
"""

RANKED_LISTS = f"""
WITH {MODEL}
SELECT user_id, list(recording_msid ORDER BY list_pos) AS pred_music
FROM reranked
WHERE list_pos <= 100
GROUP BY user_id
"""

PAIR_GLOBAL_LIST = f"""
SELECT user_id,
    (SELECT coalesce(list(recording_msid ORDER BY list_pos), []) FROM ({POPULAR_ITEMS})) AS pred_music,
    true_music
FROM ({RELEVANT_SETS})
"""

PAIR_USER_LISTS = f"""
WITH {LATEST_LISTS}
SELECT user_id, model_name, pred_music, true_music FROM newest JOIN ({RELEVANT_SETS}) USING (user_id)
"""

EVALUATION_PAIRS = f"""
WITH {SPLITS}, {DICTIONARY}, {build_popularity_cte("train")},
popular AS (
    SELECT coalesce(list(recording_intid ORDER BY list_pos), []) AS ids
    FROM chart JOIN dictionary USING (recording_msid)
    WHERE list_pos <= 100
)
SELECT user_id, (SELECT ids FROM popular) AS pred_music, list(recording_intid ORDER BY recording_intid) AS true_music
FROM ratings JOIN dictionary USING (recording_msid)
WHERE split_name = 'val'
GROUP BY user_id
"""
