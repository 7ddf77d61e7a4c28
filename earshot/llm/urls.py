"""URL canonicalization, so that equivalent URLs produce the same join key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    concat,
    concat_ws,
    greatest,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
)

from earshot.llm.expressions import bind

# Query parameters that track a visitor and do not affect page content.
TRACKING_PARAMETERS = r"(?i)^(?:utm_\w+|fbclid|gclid|jsessionid|phpsessid)(?:=|$)"

DEFAULT_PORTS = {"http": 80, "https": 443}

_URL_PARTS_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)(?:\?([^#]*))?"
)

# Percent-encoded letters, digits and - . _ ~, which RFC 3986 treats as equivalent to the literal characters.
_UNRESERVED_ESCAPE_PATTERN = "^%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: Column | str) -> Column:
    """Normalize an absolute URL. Return null for any other input, including null.

    Lowercases the scheme and host, normalizes percent-encoding and resolves dot segments. Removes credentials,
    default ports, the fragment and tracking parameters, and sorts the remaining parameters.
    """
    return bind(
        _normalize_percent_encoding(btrim(url, lit(" \t<>"))), _build_canonical_url
    )


def _build_canonical_url(url: Column) -> Column:
    scheme, host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = regexp_replace(
        lower(concat(scheme, lit("://"), host)), r"\.(?=(?::\d*)?$)|:$", ""
    )
    for name, port in DEFAULT_PORTS.items():
        origin = regexp_replace(origin, f"^({name}://.*):{port}$", "$1")
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    canonical = concat(
        origin,
        bind(path, _remove_dot_segments),
        lit("?"),
        array_join(sort_array(params), "&"),
    )
    return when(url.rlike(_URL_PARTS_PATTERN), rtrim(canonical, lit("?")))


def _normalize_percent_encoding(url: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        escape = upper(left(part, lit(3)))
        decoded = unhex(substring(part, 2, 2)).cast("string")
        normalized = concat(
            when(escape.rlike(_UNRESERVED_ESCAPE_PATTERN), decoded).otherwise(escape),
            substr(part, lit(4)),
        )
        return when(escape.rlike(r"^%\p{XDigit}{2}"), normalized).otherwise(part)

    return when(
        url.contains("%"),
        concat_ws("", transform(split(url, "(?=%)"), normalize_escape)),
    ).otherwise(url)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, greatest(size(stack) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", stack)
            .otherwise(array_append(stack, segment))
        )

    segments = split(substr(regexp_replace(path, r"(/\.\.?)$", "$1/"), lit(2)), "/")
    resolved = concat(
        lit("/"),
        array_join(
            aggregate(segments, array().cast("array<string>"), apply_segment), "/"
        ),
    )
    return when(path.contains("/.") | (path == ""), resolved).otherwise(path)
