"""DuckDB reference SQL for the only ALS result that does not depend on fitted factors."""

from earshot.plans.inputs_sql import MEAN_METRICS, SPLITS, build_results_cte

ALS_GRID_SEARCH = f"""
WITH {SPLITS},
relevant AS (
    SELECT * FROM held_out QUALIFY rank() OVER (PARTITION BY split_name, user_id ORDER BY listen_count DESC) <= 100
),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY split_name, user_id ORDER BY listen_count DESC, recording_msid) AS h
    FROM held_out
    WHERE user_id IN (SELECT user_id FROM train) AND recording_msid IN (SELECT recording_msid FROM train)
    QUALIFY rank() OVER (PARTITION BY split_name, user_id ORDER BY listen_count DESC) <= 100
),
audience AS (
    SELECT split_name, user_id, count(*) AS t FROM relevant SEMI JOIN lists USING (split_name, user_id) GROUP BY ALL
),
hits AS (SELECT split_name, user_id, h FROM lists JOIN relevant USING (split_name, user_id, recording_msid)),
{build_results_cte("split_name, user_id")},
fits AS (
    SELECT 'val' AS split_name, n_factors, reg, unnest([0.001, 1, 1000]::DOUBLE[]) AS alpha
    FROM (SELECT n_factors, unnest([0.001, 1, 1000]::DOUBLE[]) AS reg FROM (SELECT unnest([5, 50, 500]) AS n_factors))
    UNION ALL
    SELECT 'test', 5, 0.001, 1
)
SELECT fits.*, coalesce(n_users, 0) AS n_users, mean_ap, ndcg_at_10
FROM fits LEFT JOIN (SELECT split_name, {MEAN_METRICS} FROM results GROUP BY split_name) USING (split_name)
"""
