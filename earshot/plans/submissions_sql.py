"""DuckDB SQL equivalents of the queries that evaluate submitted lists."""

from earshot.plans.inputs_sql import (
    MEAN_METRICS,
    LATEST_LISTS,
    build_listen_counts_sql,
    build_results_cte,
)

_RESULTS = f"""{LATEST_LISTS},
relevant AS ({build_listen_counts_sql("interactions_test")}),
audience AS (SELECT model_name, user_id, count(*) AS t FROM newest JOIN relevant USING (user_id) GROUP BY ALL),
hits AS (SELECT model_name, user_id, h FROM entries JOIN relevant USING (user_id, recording_msid)),
{build_results_cte("model_name, user_id")}"""

LIST_RANKING_METRICS = f"""
WITH {_RESULTS}
SELECT model_name, {MEAN_METRICS}, avg(hit_rate) AS precision_at_100 FROM results GROUP BY model_name
"""

LIST_METRICS_BY_CUTOFF = f"""
WITH {_RESULTS},
cut AS (
    SELECT model_name, user_id, cutoff, t,
        count(*) FILTER (h <= cutoff) AS n_hits,
        coalesce(sum(1 / log2(h + 1)) FILTER (h <= cutoff), 0) AS gain
    FROM (SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS cutoff FROM audience) LEFT JOIN hits USING (model_name, user_id)
    GROUP BY model_name, user_id, cutoff, t
)
SELECT model_name, cutoff, count(*) AS n_users,
    avg(n_hits / cutoff) AS mean_precision,
    avg(n_hits / t) AS mean_recall,
    avg(gain / list_sum([1 / log2(i + 1) FOR i IN generate_series(1, least(t, cutoff))])) AS mean_ndcg
FROM cut
GROUP BY model_name, cutoff
"""

LIST_METRICS_BY_ACTIVITY = f"""
WITH {_RESULTS}
SELECT model_name,
    CASE
        WHEN n IS NULL THEN '0'
        WHEN n < 10 THEN '1-9'
        WHEN n < 100 THEN '10-99'
        WHEN n < 1000 THEN '100-999'
        ELSE '1000+'
    END AS activity_band,
    {MEAN_METRICS}
FROM results LEFT JOIN (SELECT user_id, count(*) AS n FROM interactions_train GROUP BY user_id) USING (user_id)
GROUP BY ALL
"""

LIST_PAIRED_COMPARISON = f"""
WITH {_RESULTS}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_users,
    avg(a.ap - b.ap) AS mean_diff,
    stddev_samp(a.ap - b.ap) / sqrt(count(*)) AS std_error,
    count(*) FILTER (a.ap - b.ap > 1e-9) AS a_wins,
    count(*) FILTER (a.ap - b.ap < -1e-9) AS b_wins
FROM results AS a JOIN results AS b ON a.user_id = b.user_id AND a.model_name < b.model_name
GROUP BY ALL
"""

LIST_CATALOG_COVERAGE = f"""
WITH {LATEST_LISTS},
known AS (
    SELECT recording_msid, count(DISTINCT user_id) AS listeners
    FROM interactions_train
    WHERE recording_msid IS NOT NULL
    GROUP BY recording_msid
),
picks AS (SELECT * FROM entries LEFT JOIN known USING (recording_msid) WHERE h <= 100)
SELECT model_name, count(DISTINCT user_id) AS n_lists,
    count(DISTINCT recording_msid) FILTER (listeners IS NOT NULL) AS n_known,
    count(DISTINCT recording_msid) FILTER (listeners IS NULL) AS n_unknown,
    n_known / nullif((SELECT count(*) FROM known), 0) AS coverage,
    avg(coalesce(listeners, 0)) FILTER (recording_msid IS NOT NULL) AS mean_listeners
FROM newest LEFT JOIN picks USING (model_name, user_id)
GROUP BY model_name
"""
