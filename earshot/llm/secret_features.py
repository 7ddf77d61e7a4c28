"""Patterns for candidate secrets, and features that separate real secrets from false positives."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    greatest,
    left,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    right,
    struct,
)

from earshot.llm.expressions import coalesce_text

# Number of characters of context on each side of a candidate.
CONTEXT_CHARS = 48

# Keywords that indicate a credential, a non-secret identifier, and a placeholder, respectively.
SECRET_NAMES = (
    "auth|bearer|credentials?|key|pass|passphrase|passwd|password|pwd|secret|token"
)
IDENTIFIER_NAMES = "build|cache|checksum|commit|digest|etag|hash|id|integrity|md5|public|revision|sha\\d*|uuid|version"
PLACEHOLDER_WORDS = "dummy|example|fake|placeholder|replace|sample"

# Credential prefixes used by well-known services, and the PEM header of a private key.
KNOWN_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abpr]-|[rs]k_live_|sk-|eyJ|-----BEGIN"

# Words that are common in placeholders and code identifiers but rare in random strings.
COMMON_WORDS = (
    "access",
    "account",
    "admin",
    "api",
    "application",
    "auth",
    "base",
    "buffer",
    "cache",
    "change",
    "class",
    "client",
    "code",
    "config",
    "connection",
    "content",
    "convert",
    "create",
    "data",
    "default",
    "dummy",
    "empty",
    "encode",
    "enter",
    "environ",
    "error",
    "example",
    "factory",
    "fake",
    "false",
    "field",
    "file",
    "from",
    "get",
    "handler",
    "header",
    "here",
    "hidden",
    "index",
    "input",
    "insert",
    "item",
    "key",
    "length",
    "list",
    "load",
    "manager",
    "me",
    "missing",
    "model",
    "name",
    "none",
    "null",
    "number",
    "object",
    "optional",
    "pass",
    "path",
    "place",
    "holder",
    "private",
    "provider",
    "public",
    "read",
    "redacted",
    "replace",
    "request",
    "required",
    "reset",
    "response",
    "sample",
    "secret",
    "self",
    "server",
    "service",
    "session",
    "settings",
    "store",
    "stream",
    "string",
    "test",
    "text",
    "token",
    "true",
    "type",
    "undefined",
    "update",
    "user",
    "value",
    "word",
    "xxx",
    "your",
)

# Path patterns that suggest documentation or tests, generated files, and live configuration.
PATH_KINDS = {
    "in_examples": "docs?/|example|fixture|readme|sample|test",
    "in_generated": r"\.lock|\.min\.|\.sum|changelog|vendor/",
    "in_settings": r"\.env|\.pem|config|credentials|deploy|settings",
}

_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=:,\\]*+(?:-[\w\s+/=:,\\]++)*+-----END [A-Z ]{0,40}-----"
_SECRET_NAME_LOOKBEHIND = (
    rf"""(?<=[=:]|[=:][ "']|[=:] ["'])(?<=(?i:{SECRET_NAMES})["']? ?[=:] ?["']?)"""
)
_ASSIGNED_SECRET_PATTERN = rf"""{_SECRET_NAME_LOOKBEHIND}[^\s"',;&]{{5,}}[^\s"',;&.]"""
_URL_PASSWORD_PATTERN = r"(?<=:)(?=[^\s:/@]{4,200}+@)(?<=://[\w.%-]{1,64}:)[^\s:/@]++"
_JWT_PATTERN = r"eyJ[\w-]{8,}+\.[\w-]++\.[\w-]++"
_LONG_ALPHANUMERIC_PATTERN = (
    r"(?=[\w+/-]{20})(?=[\w+/-]*?\d)(?=[\w+/-]*?[A-Za-z])[\w+/-]++(?:==?(?![\w\"']))?"
)

# Matches a private key, a value assigned to a credential name, a URL password, a JWT, or a long alphanumeric string.
CANDIDATE_PATTERN = rf"(?<![\w+/-])(?:{_PRIVATE_KEY_PATTERN}|{_ASSIGNED_SECRET_PATTERN}|{_URL_PASSWORD_PATTERN}|{_JWT_PATTERN}|{_LONG_ALPHANUMERIC_PATTERN})"


def candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build a feature struct from a candidate's value, context and document path. Nulls are treated as empty."""
    value, path = coalesce_text(value), lower(coalesce_text(path))
    before = lower(right(coalesce_text(before), lit(CONTEXT_CHARS)))
    after = lower(left(coalesce_text(after), lit(CONTEXT_CHARS)))
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    features = {
        "length": length,
        "class_transitions": regexp_count(
            value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")
        )
        / length,
        "digit_transitions": regexp_count(
            value, lit("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])")
        )
        / length,
        "equal_transitions": regexp_count(value, lit(r"(.)(?=\1)")) / length,
        "digit_share": match_ratio("[0-9]+"),
        "syntax_share": match_ratio(r"[-_./<>(){}\[\]]+"),
        "dictionary_coverage": match_ratio(f"(?i){'|'.join(COMMON_WORDS)}"),
        "known_prefix": value.rlike(f"^(?:{KNOWN_PREFIXES})"),
        "after_secret_name": before.rlike(
            rf"(?:(?:{SECRET_NAMES})\W{{1,5}}|://[^\s/]+:)$"
        ),
        "after_identifier_name": before.rlike(
            rf"(?<![a-z])(?:{IDENTIFIER_NAMES})(?:_key)?\W{{1,5}}$"
        ),
        "inside_url": before.rlike(r"://[^\s:]*$"),
        "near_illustration": concat_ws(" ", before, after).rlike(
            rf"\b(?:{PLACEHOLDER_WORDS})\b(?!\.\w)"
        ),
        **{kind: path.rlike(pattern) for kind, pattern in PATH_KINDS.items()},
    }
    return struct(
        *[feature.cast("double").alias(name) for name, feature in features.items()]
    )
