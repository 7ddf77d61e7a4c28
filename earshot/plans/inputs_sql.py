"""Common table expressions (CTEs) shared by the DuckDB queries."""


def build_split_cte(log: str) -> str:
    """Build the ``split`` CTE, which adds ``split_name`` and ``time_split`` to the rows of ``log``."""
    return f"""
named AS (
    SELECT *,
        CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, recording_msid NULLS FIRST)
            <= (7 * count(*) OVER (PARTITION BY user_id)) // 10 THEN 'train' ELSE 'val' END AS split_name
    FROM {log}
),
split AS (
    SELECT *, CASE split_name WHEN 'train' THEN max(ts) OVER part ELSE min(ts) OVER part END AS time_split
    FROM named
    WINDOW part AS (PARTITION BY user_id, split_name)
)"""


def build_listen_counts_sql(log: str) -> str:
    """Build a query that counts listens per user and recording in ``log``."""
    return f"""
    SELECT user_id, recording_msid, count(*) AS listen_count
    FROM {log}
    WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL
    GROUP BY ALL
"""


def build_popularity_cte(ratings: str, betas: str = "[1024]") -> str:
    """Build the ``chart`` CTE, which ranks the recordings in ``ratings`` by damped popularity for each beta."""
    return f"""
chart AS (
    SELECT beta, row_number() OVER (PARTITION BY beta ORDER BY score DESC, recording_msid)::INT AS list_pos,
        recording_msid, listens, listeners, score
    FROM (
        SELECT *, listens / (listeners + beta) AS score
        FROM (
            SELECT recording_msid, sum(listen_count)::BIGINT AS listens, count(*) AS listeners, unnest({betas}) AS beta
            FROM {ratings}
            GROUP BY recording_msid
        )
    )
)"""


def build_results_cte(group_keys: str) -> str:
    """Build the ``results`` CTE of ranking metrics per ``group_keys``.

    Requires the ``audience`` (group keys, relevant recording count ``t``) and ``hits``
    (group keys, list position ``h``) CTEs.
    """
    return f"""
results AS (
    SELECT {group_keys}, t, count(h) AS n_hits,
        coalesce(sum(j / h), 0) / t AS ap,
        coalesce(sum(1 / log2(h + 1)) FILTER (h <= 10), 0)
            / list_sum([1 / log2(i + 1) FOR i IN generate_series(1, least(t, 10))]) AS ndcg,
        count(h) FILTER (h <= 100) / 100 AS hit_rate
    FROM audience
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY {group_keys} ORDER BY h) AS j FROM hits) USING ({group_keys})
    GROUP BY {group_keys}, t
)"""


MEAN_METRICS = "count(*) AS n_users, avg(ap) AS mean_ap, avg(ndcg) AS ndcg_at_10"

USER_SPLIT_AGGREGATES = """
    count(*) FILTER (split_name = 'train') AS n_train,
    count(*) FILTER (split_name = 'val') AS n_val,
    max(ts) FILTER (split_name = 'train') AS train_until,
    min(ts) FILTER (split_name = 'val') AS val_from"""

SPLITS = f"""{build_split_cte("interactions_train")},
listens AS (
    SELECT split_name, user_id, recording_msid, ts, time_split FROM split
    UNION ALL
    SELECT 'test', user_id, recording_msid, ts, NULL FROM interactions_test
),
identified AS (SELECT * FROM listens WHERE user_id IS NOT NULL AND recording_msid IS NOT NULL),
ratings AS (SELECT split_name, user_id, recording_msid, count(*) AS listen_count FROM identified GROUP BY ALL),
train AS (SELECT * EXCLUDE (split_name) FROM ratings WHERE split_name = 'train'),
held_out AS (SELECT * FROM ratings WHERE split_name <> 'train')"""

DICTIONARY = """
dictionary AS (
    SELECT recording_msid, row_number() OVER (ORDER BY recording_msid) - 1 AS recording_intid
    FROM (SELECT recording_msid FROM interactions_train UNION SELECT recording_msid FROM interactions_test)
    WHERE recording_msid IS NOT NULL
)"""

_VALID_VECTOR_PREDICATE = (
    "len(features) = 16 AND len([x FOR x IN features IF isfinite(x)]) = 16"
)

MODEL = f"""
users AS MATERIALIZED (SELECT user_id, features::DOUBLE[] AS taste FROM user_vectors WHERE {_VALID_VECTOR_PREDICATE}),
recordings AS MATERIALIZED (SELECT recording_msid, features::DOUBLE[] AS traits FROM recording_vectors WHERE {_VALID_VECTOR_PREDICATE}),
tested AS ({build_listen_counts_sql("interactions_test")}),
reranked AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, recording_msid)::INT AS list_pos,
        recording_msid, listen_count, score
    FROM (
        SELECT *, list_dot_product(taste, traits) AS score
        FROM tested JOIN users USING (user_id) JOIN recordings USING (recording_msid)
    )
)"""

LATEST_LISTS = """
newest AS (
    SELECT model_name, user_id, pred_music
    FROM candidate_lists
    QUALIFY list_id = max(list_id) OVER (PARTITION BY model_name, user_id)
),
entries AS (
    SELECT model_name, user_id, recording_msid, min(h) AS h
    FROM (SELECT *, unnest(pred_music) AS recording_msid, generate_subscripts(pred_music, 1) AS h FROM newest)
    WHERE recording_msid IS NOT NULL
    GROUP BY ALL
)"""
