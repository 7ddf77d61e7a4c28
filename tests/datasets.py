"""Builders for small test datasets. All keys, IDs and timestamps are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from earshot.sources import schemas

SCHEMAS = {
    "interactions_train": schemas.LOG,
    "interactions_train_small": schemas.LOG,
    "interactions_test": schemas.LOG,
    "interactions_feed": schemas.FEED,
    "user_vectors": schemas.USER_VECTORS,
    "recording_vectors": schemas.RECORDING_VECTORS,
    "candidate_lists": schemas.CANDIDATE_LISTS,
    "orders": schemas.ORDERS,
    "lineitem": schemas.ORDER_LINES,
}

# Deliberately unusual strings. The last two sort differently in UTF-8 and UTF-16.
EDGE_CASE_KEYS = [
    "",
    " ",
    "NULL",
    "K001",
    "k001 ",
    "é",
    "é",
    "x" * 2000,
    "￮",
    "\U0001f3b5",
]
SKEWED_USER_ID = 7


def day(day_of_month: int) -> datetime:
    """Return midnight on the given day of January 2024."""
    return datetime(2024, 1, day_of_month)


def listens(by_user: dict) -> list[tuple]:
    """Expand shorthand into listen rows: ``{1: "a1 b3"}`` means user 1 played 'a' on day 1 and 'b' on day 3."""
    return [
        (user, play[0], day(int(play[1:])))
        for user, plays in by_user.items()
        for play in plays.split()
    ]


# Covers an exact split, duplicates that shift the cutoff, a tie at the cutoff, a single listen, and cold-start cases.
TINY_HISTORY = listens(
    {1: "a1 a2 b3 a4 c5 b6 a7 d8 b9 d10", 2: "b1 b1 b1 c2 a3", 3: "c1 b2 e2", 4: "a5"}
)
TINY_TEST = listens({1: "b11 g12", 2: "c11 c12 a13", 5: "a11"})


def build_arrow_table(rows: Iterable[Sequence], schema) -> pa.Table:
    """Build an Arrow table from tuples and a Spark schema."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def write_data_folder(root: Path, n_files: int = 1, **tables: Sequence[tuple]) -> str:
    """Write every table as Parquet under ``root``. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        folder = root / f"{name}.parquet"
        folder.mkdir(parents=True)
        for part in range(n_files):
            pq.write_table(
                build_arrow_table(tables.get(name, [])[part::n_files], schema),
                folder / f"{part}.parquet",
            )
    return str(root)


def make_clustered_ratings() -> tuple[list[tuple], list[tuple]]:
    """Build train and holdout ratings for four user clusters. All recordings are equally popular."""
    train, holdout = [], []
    for user in range(200):
        for item in range(user % 4, 100, 4):
            (holdout if (user // 4 + item // 4) % 5 == 0 else train).append(
                (2**40 + user, f"r{item:02d}", 1)
            )
    return train, holdout


def make_empty_join_tables() -> dict[str, list[tuple]]:
    """Build tables where most joins have an empty side: validation without train, users without valid recordings."""
    return {
        "interactions_train": [
            *listens({1: "a1", 2: "b2"}),
            (3, None, day(1)),
            (3, "c", day(2)),
        ],
        "interactions_test": TINY_TEST,
        "interactions_feed": [(1, "a", day(1), day(2)), (9, "z", None, day(2))],
        "user_vectors": [(1, [0.5] * 16), (8, None)],
        "recording_vectors": [("a", [0.5])],
        "candidate_lists": [(1, "stranger", 99, ["a"])],
        "orders": [(1, 1, datetime(1999, 1, 1))],
        "lineitem": [(1, 1)],
    }


def make_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Build tables with nulls, ties, bad timestamps, invalid vectors, and skew on one user, recording and listen."""
    rng = random.Random(seed)
    users = [*range(20), -3, 2**31, 2**62, None]
    keys = [*EDGE_CASE_KEYS, *(f"k{i:03d}" for i in range(500)), None]

    def random_timestamp(start: datetime, days: int) -> datetime | None:
        if rng.random() < 0.06:
            return rng.choice(
                [None, datetime(1970, 1, 1), datetime(2036, 2, 7, 6, 28, 16)]
            )
        return start + timedelta(
            days=rng.randrange(days), microseconds=rng.choice([0, 0, 0, 1, 7 * 10**9])
        )

    def random_log(
        size: int, start: datetime, days: int, user_ids: list, msids: list
    ) -> list[tuple]:
        rows = [
            (
                rng.choice(user_ids),
                rng.choice(msids[:60] + msids),
                random_timestamp(start, days),
            )
            for _ in range(size)
        ]
        rows += [
            (SKEWED_USER_ID, rng.choice(msids), random_timestamp(start, days))
            for _ in range(2 * size)
        ]
        rows += [
            (None, rng.choice(msids), random_timestamp(start, days))
            for _ in range(size // 5)
        ]
        rows += [
            (
                rng.choice(user_ids),
                rng.choice(["k000", None]),
                random_timestamp(start, days),
            )
            for _ in range(size // 3)
        ]
        rows += [(3, "k002", start + timedelta(days=days // 2))] * size + [
            (None, None, None)
        ] * 3
        rows += rng.sample(rows, size // 10)
        rng.shuffle(rows)
        return rows

    def random_vector() -> list | None:
        valid = [rng.randint(-4, 4) / 8 for _ in range(16)]
        invalid = [
            None,
            [],
            valid[:9],
            valid + [0.5],
            [float("nan")] + valid[1:],
            valid[1:] + [float("inf")],
        ]
        edge_cases = [
            *invalid,
            [None] + valid[1:],
            [0.0] * 16,
            [0.0] * 16,
            [0.25] * 16,
            [0.25] * 16,
        ]
        return rng.choice(edge_cases) if rng.random() < 0.3 else valid

    def random_submission() -> list | None:
        return (
            None
            if rng.random() < 0.1
            else rng.choices([*keys, "nowhere"], k=rng.choice([0, 3, 100, 260]))
        )

    history = random_log(450, datetime(2023, 9, 1), 120, users, keys[:450] + [None]) + [
        (21, "k001", None),
        (22, None, day(1)),
    ]
    feed = (
        random_log(
            120, datetime(2023, 12, 25), 14, [*users, 50, 51], [*keys, "new", "New"]
        )
        + history[:30]
    )
    arrival_times = [
        day(rng.randint(1, 8)) + timedelta(microseconds=rng.choice([0, 0, 1]))
        for _ in feed
    ]
    list_keys = [
        (rng.choice(["b", "B", "ä"]), rng.choice([*users[:-1], 99])) for _ in range(110)
    ]
    order_dates = [
        None,
        datetime(2000, 8, 1),
        *(datetime(2000, month, 9) for month in range(1, 11)),
    ]
    return {
        "interactions_train": history,
        "interactions_train_small": [
            row for row in history if row[0] in (1, 2, 3, None)
        ],
        "interactions_test": random_log(
            200, datetime(2023, 12, 1), 90, [*users[4:], 40], keys
        )
        + history[:40],
        "interactions_feed": [
            (*row, arrival_time) for row, arrival_time in zip(feed, arrival_times)
        ],
        "user_vectors": [
            (user, [0.125] * 16 if user == SKEWED_USER_ID else random_vector())
            for user in [*users[2:-1], 60]
        ],
        "recording_vectors": [
            (key, random_vector()) for key in [*keys[:400], "unplayed"]
        ],
        "candidate_lists": [
            (i, *list_key, random_submission()) for i, list_key in enumerate(list_keys)
        ]
        + [(900, "silent", 5, None), (901, "stranger", 99, ["k000"])],
        "orders": [
            (order, rng.choice(users), rng.choice(order_dates)) for order in range(150)
        ],
        "lineitem": [
            (rng.randrange(160), rng.choice([None, *range(130)])) for _ in range(700)
        ],
    }
