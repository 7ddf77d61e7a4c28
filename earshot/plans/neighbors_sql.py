"""DuckDB SQL equivalents of the item-item similarity queries, based on shared listeners."""

from earshot.plans.inputs_sql import (
    MEAN_METRICS,
    SPLITS,
    build_listen_counts_sql,
    build_results_cte,
)


def _build_neighbors_cte(ratings: str) -> str:
    return f"""
heard AS (SELECT user_id, recording_msid, count(*) OVER (PARTITION BY recording_msid) AS listeners FROM {ratings}),
neighbors AS (
    SELECT recording_msid,
        row_number() OVER (PARTITION BY recording_msid ORDER BY round(similarity, 9) DESC, neighbor_msid)::INT
            AS list_pos,
        neighbor_msid, similarity
    FROM (
        SELECT a.recording_msid, b.recording_msid AS neighbor_msid,
            count(*) / sqrt(any_value(a.listeners * b.listeners)) AS similarity
        FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.recording_msid <> b.recording_msid
        GROUP BY ALL
    )
    QUALIFY list_pos <= 100
)"""


RECORDING_NEIGHBORS = f"""
WITH history AS ({build_listen_counts_sql("interactions_train")}), {_build_neighbors_cte("history")}
SELECT * FROM neighbors
"""

COLISTEN_BASELINE = f"""
WITH {SPLITS}, {_build_neighbors_cte("train")},
lists AS (
    SELECT user_id, neighbor_msid AS recording_msid,
        row_number() OVER (PARTITION BY user_id ORDER BY round(sum(similarity), 9) DESC, neighbor_msid) AS h
    FROM train JOIN neighbors USING (recording_msid)
    GROUP BY user_id, neighbor_msid
    QUALIFY h <= 100
),
audience AS (SELECT split_name, user_id, count(*) AS t FROM held_out GROUP BY ALL),
hits AS (SELECT split_name, user_id, h FROM held_out JOIN lists USING (user_id, recording_msid)),
{build_results_cte("split_name, user_id")}
SELECT split_name, {MEAN_METRICS} FROM results GROUP BY split_name
"""
