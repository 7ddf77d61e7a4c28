"""DuckDB SQL equivalents of the popularity queries."""

from earshot.plans.inputs_sql import (
    MEAN_METRICS,
    SPLITS,
    build_popularity_cte,
    build_listen_counts_sql,
    build_results_cte,
    build_split_cte,
)

_BETAS = "[2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096]"

_HISTORY_POPULARITY = build_popularity_cte(
    f"({build_listen_counts_sql('interactions_train')})"
)

_SWEEP = f"""{SPLITS}, {build_popularity_cte("train", _BETAS)},
audience AS (
    SELECT unnest({_BETAS}) AS beta, split_name, user_id, count(*) AS t FROM ratings GROUP BY split_name, user_id
),
hits AS (
    SELECT beta, split_name, user_id, list_pos AS h FROM ratings JOIN chart USING (recording_msid) WHERE list_pos <= 100
),
{build_results_cte("beta, split_name, user_id")},
default_on_val AS (SELECT * FROM results WHERE beta = 1024 AND split_name = 'val')"""


def _build_validation_cte(log: str, beta: int) -> str:
    """Build the ``train`` CTE and the ``results`` CTE of the baseline's val metrics for ``log``."""
    return f"""{build_split_cte(log)},
train AS ({build_listen_counts_sql("(FROM split WHERE split_name = 'train')")}),
val AS ({build_listen_counts_sql("(FROM split WHERE split_name = 'val')")}),
{build_popularity_cte("train", f"[{beta}]")},
audience AS (SELECT user_id, count(*) AS t FROM val GROUP BY user_id),
hits AS (SELECT user_id, list_pos AS h FROM val JOIN chart USING (recording_msid) WHERE list_pos <= 100),
{build_results_cte("user_id")}"""


POPULARITY_SCORES = f"WITH {_HISTORY_POPULARITY} SELECT recording_msid, listens, listeners, score FROM chart"

POPULAR_ITEMS = f"WITH {_HISTORY_POPULARITY} SELECT * EXCLUDE (beta) FROM chart WHERE list_pos <= 100"

RECORDING_POPULARITY = f"""
WITH {SPLITS}, {build_popularity_cte("train")}
SELECT recording_msid, listens, listeners, score, list_pos::BIGINT AS list_pos FROM chart
"""

POPULARITY_TOP_LISTS = f"WITH {_SWEEP} SELECT * FROM chart WHERE list_pos <= 100"

POPULARITY_SWEEP = f"WITH {_SWEEP} SELECT beta, split_name, {MEAN_METRICS} FROM results GROUP BY beta, split_name"

POPULARITY_SELECT_BETA = f"""
WITH {_SWEEP}
SELECT beta,
    coalesce(avg(ap) FILTER (split_name = 'val'), 0) AS val_mean_ap,
    coalesce(avg(ap) FILTER (split_name = 'test'), 0) AS test_mean_ap,
    coalesce(avg(ndcg) FILTER (split_name = 'test'), 0) AS test_ndcg_at_10
FROM (SELECT unnest({_BETAS}) AS beta) LEFT JOIN results USING (beta)
GROUP BY beta
ORDER BY round(val_mean_ap, 9) DESC, beta
LIMIT 1
"""

POPULARITY_USER_METRICS = f"""
WITH {_SWEEP}
SELECT split_name, user_id, t AS n_relevant, n_hits, ap AS average_precision, ndcg AS ndcg_at_10
FROM results
WHERE beta = 1024 AND split_name <> 'train'
"""

MEAN_AVERAGE_PRECISION = (
    f"WITH {_SWEEP} SELECT count(*) AS n_users, avg(ap) AS mean_ap FROM default_on_val"
)

NDCG_AT_K = f"WITH {_SWEEP} SELECT count(*) AS n_users, avg(ndcg) AS ndcg_at_10 FROM default_on_val"

PRECISION_AT_K = f"WITH {_SWEEP} SELECT count(*) AS n_users, avg(hit_rate) AS precision_at_100 FROM default_on_val"

POPULARITY_UNHEARD_LISTS = f"""
WITH {SPLITS}, {build_popularity_cte("train")},
places AS (
    SELECT user_id, unnest(generate_series(1, 100 + count(*))) AS list_pos FROM ratings GROUP BY user_id
),
unheard AS (
    SELECT user_id, recording_msid, score
    FROM places JOIN chart USING (list_pos) ANTI JOIN train USING (user_id, recording_msid)
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, recording_msid)::INT AS list_pos,
    recording_msid, score
FROM unheard
QUALIFY list_pos <= 100
"""

POPULARITY_MONTHLY_BACKTEST = f"""
WITH dated AS (
    SELECT user_id, recording_msid, date_trunc('month', ts)::DATE AS month_start
    FROM interactions_train
    WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL AND ts IS NOT NULL
),
scores AS (
    SELECT months.month_start, recording_msid, count(*) / (count(DISTINCT user_id) + 1024) AS score
    FROM (SELECT DISTINCT month_start FROM dated) AS months JOIN dated ON dated.month_start < months.month_start
    GROUP BY ALL
),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY score DESC, recording_msid) AS h
    FROM scores
    QUALIFY h <= 100
),
relevant AS (SELECT DISTINCT * FROM dated WHERE month_start IN (SELECT month_start FROM lists)),
audience AS (SELECT month_start, user_id, count(*) AS t FROM relevant GROUP BY ALL),
hits AS (SELECT month_start, user_id, h FROM relevant JOIN lists USING (month_start, recording_msid)),
{build_results_cte("month_start, user_id")}
SELECT month_start, {MEAN_METRICS} FROM results GROUP BY month_start
"""

DUPLICATE_EFFECT_ON_METRICS = "UNION ALL".join(
    f"""
(
    WITH {_build_validation_cte(log, 1024)}
    SELECT '{name}' AS history_name, (SELECT coalesce(sum(listen_count), 0)::BIGINT FROM train) AS n_train, {MEAN_METRICS}
    FROM results
)
"""
    for name, log in (
        ("raw", "interactions_train"),
        (
            "deduplicated",
            "(SELECT DISTINCT user_id, recording_msid, ts FROM interactions_train)",
        ),
    )
)

PURCHASE_LOG_BASELINE = f"""
WITH purchases AS (
    SELECT o_custkey AS user_id, l_partkey::VARCHAR AS recording_msid, o_orderdate AS ts
    FROM orders JOIN lineitem ON o_orderkey = l_orderkey
    WHERE o_orderdate < TIMESTAMP '2000-08-01'
),
{_build_validation_cte("purchases", 16)}
SELECT {MEAN_METRICS} FROM results
"""
