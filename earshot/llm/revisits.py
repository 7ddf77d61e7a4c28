"""Resolve a crawl's not-modified revisit records into full responses.

A crawler stores no payload for a "304 Not Modified" response. If the validators match, the payload is
taken from the latest earlier full response for the same canonical URL, and that response's headers are
updated from the revisit where permitted (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    isnull,
    last,
    least,
    lit,
    lower,
    sequence,
    spark_partition_id,
    split,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from earshot.functions.hashing import hash_bucket
from earshot.llm.expressions import bind
from earshot.llm.urls import canonical_url
from earshot.operators.skew import get_salt_bucket_counts
from earshot.sources.scratch import keep, materialize, scratch_scope

# Headers that describe the stored payload, and hop-by-hop headers. A revisit updates neither.
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
CONNECTION_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

# Minimum revisit count for salting a response across tasks. It is low because rows with payloads are large.
MIN_HEAVY_REVISITS = 100


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the parsed records.

    Each row has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``captured_at``; the ``original_id`` and
    ``original_at`` of the latest strictly earlier, untruncated response with status 200; and an ``outcome``:

    - ``resolved``: ``headers`` are merged and ``payload`` is the original's. Both are null for other outcomes.
    - ``validator_mismatch``: the payload digests differ, or the ETags do (falling back to Last-Modified).
    - ``unverifiable``: validators are present, but none is present on both sides.
    - ``no_original``: no such response exists, or the revisit's URL or timestamp is missing or malformed.

    Responses without a URL or timestamp are never originals, and timestamp ties go to the greatest id.
    Responses are deduplicated; duplicate revisits each produce a row. Other columns are ignored, and
    empty input returns an empty result. Payloads are shuffled only once, after all outcomes are computed.
    """
    is_full_response = (
        (col("record_type") == "response")
        & (col("status") == 200)
        & ~col("is_truncated").eqNullSafe(True)
    )
    is_not_modified = (col("status") == 304) | col("profile").endswith(
        "server-not-modified"
    )
    is_revisit = (col("record_type") == "revisit") & is_not_modified
    metadata_cols = [
        "record_id",
        "record_type",
        "url",
        "captured_at",
        "payload_digest",
        "headers",
    ]
    # A 128-bit response identifier, used as the join key to fetch payloads in a second pass.
    fingerprint = concat_ws(
        "/", *[F.hex(xxhash64(lit(seed), *metadata_cols)) for seed in (1, 2)]
    ).alias("fingerprint")

    with scratch_scope(records.sparkSession):
        metadata = _filter_without_pushdown(
            records.select(
                *metadata_cols, (is_full_response | is_revisit).alias("wanted")
            )
        )
        metadata = materialize(
            metadata.withColumn("canonical_url", canonical_url("url"))
        )
        responses = metadata.filter(
            "record_type = 'response' AND canonical_url IS NOT NULL AND captured_at IS NOT NULL"
        )
        stored = struct(fingerprint, "payload_digest", "headers").alias("stored")
        original = struct(
            col("captured_at").alias("original_at"),
            col("record_id").alias("original_id"),
            stored,
        )
        matched = _join_as_of(
            metadata.filter("record_type = 'revisit'"),
            responses.withColumn("original", original),
        )

        is_resolved = col("outcome") == "resolved"
        resolutions = matched.withColumn("outcome", _resolution_outcome()).select(
            *[
                "record_id",
                "url",
                "canonical_url",
                "captured_at",
                "original_id",
                "original_at",
                "outcome",
            ],
            when(
                is_resolved, _merge_headers(col("stored.headers"), col("headers"))
            ).alias("headers"),
            when(is_resolved, col("stored.fingerprint")).alias("fingerprint"),
        )
        resolutions = keep(materialize(resolutions))
    full_responses = _filter_without_pushdown(
        records.select(*metadata_cols, "payload", is_full_response.alias("wanted"))
    )
    return _attach_payloads(resolutions, full_responses.select(fingerprint, "payload"))


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header with the given lowercase name, or null if absent."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _filter_without_pushdown(df: DataFrame) -> DataFrame:
    """Filter on ``wanted`` while blocking predicate pushdown, which would evaluate the parsing repeatedly."""
    return df.withColumn("wanted", explode(when(col("wanted"), array("wanted")))).drop(
        "wanted"
    )


def _join_as_of(revisits: DataFrame, originals: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier ``original`` for its URL.

    Captures are first deduplicated by URL and timestamp. One window runs within each URL and hour, and
    another across hours with one row per hour, so no task sorts all the captures of a hot URL.
    """
    join_keys = ["canonical_url", "captured_at"]
    captures = originals.select(*join_keys, "original").unionByName(
        revisits.select(*join_keys), allowMissingColumns=True
    )
    deduplicated = captures.groupBy(*join_keys).agg(F.max("original").alias("original"))
    deduplicated = materialize(
        deduplicated.withColumn("hour", floor(unix_seconds("captured_at") / 3600))
    )

    def get_previous_original(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("original", ignorenulls=True).over(window)

    hourly_latest = deduplicated.groupBy("canonical_url", "hour").agg(
        F.max("original").alias("original")
    )
    forward_filled = hourly_latest.select(
        "canonical_url",
        "hour",
        get_previous_original("hour", "canonical_url").alias("original"),
    )
    # Forward-filled rows have a null timestamp, so they sort first within their hour.
    timeline = deduplicated.unionByName(
        forward_filled.dropna(subset="original"), allowMissingColumns=True
    )
    matches = timeline.select(
        *join_keys,
        get_previous_original("captured_at", "canonical_url", "hour").alias("original"),
    )
    return revisits.join(
        materialize(matches.dropna().select(*join_keys, "original.*")),
        join_keys,
        "left",
    )


def _resolution_outcome() -> Column:
    new_headers = col("headers")
    stored_headers = col("stored.headers")
    digests = col("payload_digest"), col("stored.payload_digest")
    etags, dates = (
        [header_value(headers, name) for headers in (new_headers, stored_headers)]
        for name in ("etag", "last-modified")
    )
    # A weak ETag on the revisit also matches the equivalent strong ETag, but a strong ETag requires a strong match.
    etags_match = (etags[0] == etags[1]) | (etags[0] == concat(lit("W/"), etags[1]))
    validators_match = least(
        digests[0] == digests[1], coalesce(etags_match, dates[0] == dates[1])
    )
    return (
        when(isnull("original_at"), "no_original")
        .when(~validators_match, "validator_mismatch")
        .when(validators_match | coalesce(*etags, *dates).isNull(), "resolved")
        .otherwise("unverifiable")
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the stored headers that are not overridden, followed by the permitted new headers."""
    stored_headers, new_headers = (
        coalesce(headers, array()) for headers in (stored_headers, new_headers)
    )
    connection = concat_ws(
        ",",
        F.filter(new_headers, lambda header: header["name"] == "connection")["value"],
    )
    excluded_names = concat(
        lit([*PAYLOAD_HEADERS, *CONNECTION_HEADERS]),
        split(lower(connection), r"\s*,\s*"),
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        return bind(
            names,
            lambda bound_names: F.filter(
                headers, lambda header: ~array_contains(bound_names, header["name"])
            ),
        )

    return bind(
        drop_headers(new_headers, excluded_names),
        lambda updates: concat(drop_headers(stored_headers, updates["name"]), updates),
    )


def _attach_payloads(resolutions: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each resolved revisit to its original's deduplicated payload, salting hot keys to reduce skew."""
    n_salts = get_salt_bucket_counts(
        resolutions, "fingerprint", at_least=MIN_HEAVY_REVISITS
    )
    n_salts = lit(1) if n_salts is None else n_salts
    salted_revisits = resolutions.withColumn(
        "salt", hash_bucket(n_salts, "record_id", "captured_at", spark_partition_id())
    )
    salted_responses = responses.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    payloads = salted_responses.groupBy("fingerprint", "salt").agg(
        F.max("payload").alias("payload")
    )
    return salted_revisits.join(payloads, ["fingerprint", "salt"], "left").drop(
        "fingerprint", "salt"
    )
