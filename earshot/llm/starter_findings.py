"""Labelled findings for bootstrapping a secret scanner until a team has its own triaged findings.

All values are synthetic, generated from hashes to match the formats of real credentials and common false positives.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    create_map,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    transform,
    when,
)

from earshot.functions.hashing import hash_bucket
from earshot.llm.frames import create_local_dataframe
from earshot.llm.secret_features import COMMON_WORDS

# In a template, <name:min:max> expands to between min and max random entries from the named alphabet.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "digit": string.digits,
    "upper": string.ascii_uppercase + "234567",
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "typed": string.ascii_letters + 3 * string.digits + "!#$%*@",
    "word": COMMON_WORDS,
    "Word": [word.title() for word in COMMON_WORDS],
    "WORD": [word.upper() for word in COMMON_WORDS],
    "prose": [consonant + vowel for consonant in "bdghlmnprst" for vowel in "aeiou"],
}

# Context that precedes a value.
ASSIGNMENT_PREFIXES = (
    "password=",
    "password: ",
    'PASSWORD = "',
    "passwd=",
    "pwd=",
    "api_key=",
    '"api_key": "',
    "secret: ",
    "client_secret='",
    "token=",
    'token = "',
    "auth_token: ",
)
LOGIN_URL_PREFIXES = ("postgres://app:", "https://deploy:")
IDENTIFIER_PREFIXES = (
    "commit ",
    "revision ",
    "sha256: ",
    "md5=",
    "checksum: ",
    'etag: "',
    "request_id=",
    "uuid: ",
    '"integrity": "',
    "cache_key=",
    "public_key: ",
    "build ",
)
PROSE_PREFIXES = ("", "use ", "see ", "and then ", ".\n")

PRIVATE_KEY_TEMPLATES = tuple(
    f"-----BEGIN {kind}PRIVATE KEY-----\n<base64:20:{max_length}>\n-----END {kind}PRIVATE KEY-----"
    for kind in ("", "RSA ", "EC ", "OPENSSH ")
    for max_length in (64, 600)
)

PATHS = (
    "",
    "",
    "",
    "src/app.py",
    "notes.txt",
    "config/settings.yml",
    "docs/setup.md",
    "tests/test_client.py",
)

# Each family is (label, value templates, prefixes, family-specific paths in addition to PATHS).
FINDING_FAMILIES = (
    (
        True,
        (
            "<hex:12:24>",
            "<hex:32:64>",
            "<alnum:16:48>",
            "<base64:24:64>",
            "<typed:8:20>",
        ),
        ASSIGNMENT_PREFIXES,
        (".env",),
    ),
    (
        True,
        ("<hex:16:40>", "<alnum:10:24>", "<prose:2:4><digit:2:4>"),
        ASSIGNMENT_PREFIXES + LOGIN_URL_PREFIXES,
        ("deploy/run.sh",),
    ),
    (
        True,
        ("AKIA<upper:16:16>", "ASIA<upper:16:16>"),
        4 * PROSE_PREFIXES + ASSIGNMENT_PREFIXES + ("key_id=",),
        ("credentials",),
    ),
    (
        True,
        ("sk-<alnum:20:60>", "glpat-<alnum:20:20>", "gho_<hex:36:36>"),
        3 * PROSE_PREFIXES + ASSIGNMENT_PREFIXES,
        (),
    ),
    (
        True,
        (
            "ghp_<alnum:36:36>",
            "AIza<alnum:35:35>",
            "sk_live_<alnum:24:32>",
            "xoxb-<digit:10:12>-<alnum:24:24>",
        ),
        3 * PROSE_PREFIXES + ASSIGNMENT_PREFIXES,
        (".env",),
    ),
    (
        True,
        ("eyJ<alnum:20:40>.<alnum:30:90>.<alnum:43:43>", "<alnum:24:64>"),
        ("Authorization: Bearer ",),
        (),
    ),
    (True, PRIVATE_KEY_TEMPLATES, PROSE_PREFIXES + ("private_key: ",), ("server.pem",)),
    (
        False,
        (
            "<word:2:3>",
            "your_<word:1:1>_here",
            "<<word:1:1>-<word:1:1>>",
            "${<WORD:1:1>_<WORD:1:1>}",
            "[<WORD:1:2>]",
        ),
        ASSIGNMENT_PREFIXES + LOGIN_URL_PREFIXES,
        ("README.md",),
    ),
    (
        False,
        (
            "self.<word:1:2>",
            "get<Word:1:3>()",
            "<prose:3:6>",
            "xxxxxxxxxxxx",
            "********",
            "<word:2:2>123",
        ),
        ASSIGNMENT_PREFIXES,
        ("examples/login.py",),
    ),
    (
        False,
        ("AKIA<upper:1:5>EXAMPLE<WORD:1:2>", "ghp_xxxxxxxxxxxxxxxxxxxx<digit:1:1>"),
        PROSE_PREFIXES + ASSIGNMENT_PREFIXES,
        (),
    ),
    (
        False,
        ("<word:1:1><digit:3:6>",),
        ("for example, password=", "replace the dummy token: "),
        ("README.md",),
    ),
    (
        False,
        (
            "<hex:32:32>",
            "<hex:40:40>",
            "<hex:64:64>",
            "<hex:8:8>-<hex:4:4>-<hex:4:4>-<hex:4:4>-<hex:12:12>",
        ),
        IDENTIFIER_PREFIXES + PROSE_PREFIXES,
        ("CHANGELOG", "go.sum"),
    ),
    (
        False,
        ("<base64:40:120>==", "<alnum:20:32>"),
        IDENTIFIER_PREFIXES + ("data:image/png;base64,",),
        ("yarn.lock",),
    ),
    (
        False,
        (
            "<Word:3:5><digit:1:3>",
            "<word:2:3>_<word:2:2>_v<digit:1:2>",
            "<prose:4:6>-<prose:4:6>-<digit:2:4>",
        ),
        PROSE_PREFIXES,
        (),
    ),
    (
        False,
        (
            "<upper:20:22>",
            "<alnum:20:48>",
            "<word:1:1>_<alnum:20:36>",
            "<base64:60:700>",
        ),
        PROSE_PREFIXES,
        (),
    ),
    (
        False,
        ("com/<prose:3:6>/<digit:4:8>/<alnum:6:14>",),
        ("https://www.site.", "see http://cdn.host."),
        (),
    ),
)


def generate_synthetic_findings(
    spark: SparkSession, per_family: int = 300, seed: int = 42
) -> DataFrame:
    """Generate ``per_family`` findings for each family, with the columns that ``fit_scanner`` expects."""
    schema = "family int, is_secret boolean, shapes array<string>, leads array<string>, paths array<string>"
    rows = [
        (family_id, *family[:3], PATHS + family[3])
        for family_id, family in enumerate(FINDING_FAMILIES)
    ]
    samples = spark.range(per_family * len(FINDING_FAMILIES)).withColumn(
        "family", col("id") % len(FINDING_FAMILIES)
    )
    samples = samples.join(
        broadcast(create_local_dataframe(spark, rows, schema)), "family"
    )

    def choose_by_hash(choices: Column, *salt: Column) -> Column:
        return choices[hash_bucket(size(choices), "id", lit(seed), *salt)]

    alphabets = create_map(
        *[
            part
            for name, entries in ALPHABETS.items()
            for part in (lit(name), _string_array_literal(entries))
        ]
    )

    def expand_placeholder(part: Column, position: Column) -> Column:
        name, min_count, max_count = (
            regexp_extract(part, r"^<(\w+):(\d+):(\d+)>$", group) for group in (1, 2, 3)
        )
        count = choose_by_hash(
            sequence(min_count.cast("int"), max_count.cast("int")), position
        )
        entries = transform(
            sequence(lit(1), count),
            lambda i: choose_by_hash(alphabets[name], position, i),
        )
        return when(name == "", part).otherwise(concat_ws("", entries))

    parts = split(choose_by_hash(col("shapes"), lit("shape")), r"(?=<\w+:)|(?<=\d>)")
    return samples.select(
        concat_ws("", transform(parts, expand_placeholder)).alias("value"),
        choose_by_hash(col("leads"), lit("lead")).alias("before"),
        choose_by_hash(lit(["", "\n", '"', " and so on"]), lit("after")).alias("after"),
        choose_by_hash(col("paths"), lit("path")).alias("path"),
        "is_secret",
    )


def _string_array_literal(entries: Sequence[str]) -> Column:
    return split(lit(" ".join(entries)), " ")
