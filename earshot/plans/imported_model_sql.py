"""DuckDB SQL equivalents of the imported model queries. Rankings score every recording by brute force."""

from earshot.plans.inputs_sql import (
    MEAN_METRICS,
    MODEL,
    SPLITS,
    build_popularity_cte,
    build_listen_counts_sql,
    build_results_cte,
)

_SCORES = f"""{MODEL},
scores AS (SELECT user_id, recording_msid, list_dot_product(taste, traits) AS score FROM users, recordings)"""

_LIST_POS = "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, recording_msid)::INT AS list_pos"

RERANK_BY_SCORE = f"WITH {MODEL} SELECT * FROM reranked WHERE list_pos <= 100"

SCORE_RMSE = f"""
WITH {MODEL}
SELECT count(*) AS n_scored,
    (SELECT count(*) FROM tested) - count(*) AS n_dropped,
    sqrt(avg((score - listen_count) ** 2)) AS rmse
FROM reranked
"""

RMSE = f"""
WITH {SPLITS}, {MODEL},
scored AS (
    SELECT split_name, user_id, recording_msid, list_dot_product(taste, traits) AS score
    FROM ratings JOIN users USING (user_id) JOIN recordings USING (recording_msid)
)
SELECT split_name, count(score) AS n_scored, count(*) - count(score) AS n_dropped,
    sqrt(avg((score - listen_count) ** 2)) AS rmse,
    sqrt(avg(listen_count ** 2) FILTER (score IS NOT NULL)) AS zero_rmse
FROM ratings LEFT JOIN scored USING (split_name, user_id, recording_msid)
GROUP BY split_name
"""

RECOMMEND_TOP_K = f"""
WITH {_SCORES}
SELECT user_id, {_LIST_POS}, recording_msid, score FROM scores QUALIFY list_pos <= 100
"""

STORED_MODEL_EVALUATION = f"""
WITH {_SCORES},
lists AS (
    SELECT 'rerank' AS protocol, user_id, list_pos, recording_msid FROM reranked
    UNION ALL
    SELECT 'catalog', user_id, {_LIST_POS}, recording_msid FROM scores
),
relevant AS (
    SELECT 'rerank' AS protocol, user_id, recording_msid
    FROM tested
    WHERE user_id IN (SELECT user_id FROM reranked)
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY listen_count DESC) <= 100
    UNION ALL
    SELECT 'catalog', user_id, recording_msid FROM tested
),
audience AS (SELECT protocol, user_id, count(*) AS t FROM relevant GROUP BY ALL),
hits AS (
    SELECT protocol, user_id, list_pos AS h
    FROM lists JOIN relevant USING (protocol, user_id, recording_msid)
    WHERE list_pos <= 100
),
{build_results_cte("protocol, user_id")}
SELECT 'rerank' AS protocol, {MEAN_METRICS} FROM results WHERE results.protocol = 'rerank'
UNION ALL
SELECT 'catalog', {MEAN_METRICS} FROM results WHERE protocol = 'catalog'
"""

RECOMMEND_UNHEARD_WITH_FALLBACK = f"""
WITH {_SCORES},
heard AS ({build_listen_counts_sql("interactions_train")}),
{build_popularity_cte("heard")},
cold AS ((SELECT user_id FROM heard UNION SELECT user_id FROM user_vectors) EXCEPT SELECT user_id FROM users),
candidates AS (
    SELECT *, 'model' AS served_by FROM scores
    UNION ALL
    SELECT user_id, recording_msid, score, 'popularity' FROM cold, chart
)
SELECT user_id, {_LIST_POS}, recording_msid, score, served_by
FROM candidates ANTI JOIN heard USING (user_id, recording_msid)
QUALIFY list_pos <= 100
"""
