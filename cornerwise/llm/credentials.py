"""Detect secrets and link them to the identifiers and endpoints that make them usable credentials.

A few patterns are always reported. A username, short password or host is inconclusive on its own, so
these are only candidates. An interval join links each secret to the nearest access identifier and the
nearest endpoint in its scope, and candidates are reported only if they complete a credential.

Texts are scanned once, in the JVM, and are never shuffled. Reports never contain the secret values.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_prepend,
    arrays_zip,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cornerwise.llm.corpus import bind_once, row_key, select_texts, text_or_empty
from cornerwise.llm.masks import apply_masks
from cornerwise.sources.folders import materialize, materialize_result

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
BREAK = "break"

# Maximum distance, in code points, between a secret and another part of its credential.
MAX_LINK_DISTANCE = 300


class CredentialPattern(NamedTuple):
    """A regex that ends with its only capture group, the value. `least` is the value's minimum length.

    The reported span covers the value, or the entire match if `whole` is set.
    """

    kind: str
    role: str
    pattern: str
    least: int = 1
    whole: bool = False


# Lookbehinds and possessive quantifiers keep matching linear-time on long runs of letters or spaces.
_ASSIGNMENT = r"""["']?+ *+[:=] *+["']?+"""
_NOT_PLACEHOLDER = r"(?![$%<{\[(*]|(?:none|null|true|false|x++)(?!\w))"
_VALUE = rf"""{_NOT_PLACEHOLDER}([^\s"',;&]++)"""
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*+(?::[0-9]++)?+"
_USERINFO_CHAR = r"[^\s/:@]"
_SECRET_LABEL = "passw(?:or)?d|pwd|secret|token|(?:secret(?:_access)?|api|account)_?key"
_USER_LABEL = "user(?:_?name|[ _]?id)?|login|(?:client|app)_?id|account_?(?:name|sid)"
_MIXED_CHARS_LOOKAHEAD = "".join(
    rf"(?=[\w+/]*?[{char_range}])" for char_range in ("A-Z", "a-z", "0-9")
)
_ENDPOINT_LABEL = "host(?:name)?|server|endpoint"
_XML_ELEMENT_VALUE = rf">\s*+{_NOT_PLACEHOLDER}([^\s<]++)(?=\s*+</)"
_CLI_ARG_SEPARATOR = r""" ++["']?+(?![-:=])"""
_NETRC_MACHINE = r"machine\s++(?=[\w-]++\.\w)"

BASE_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]++)",
        12,
        whole=True,
    ),
    CredentialPattern("access", IDENTIFIER, r"(AKIA[A-Z0-9]{14,}+)"),
    CredentialPattern("hex", SECRET, r"([0-9a-f]{16,}+)"),
)
WEAK_PATTERNS = (
    CredentialPattern(
        "password", SECRET, rf"(?i)(?:{_SECRET_LABEL}){_ASSIGNMENT}{_VALUE}", 4
    ),
    CredentialPattern(
        "password", SECRET, rf"://{_USERINFO_CHAR}*+:{_NOT_PLACEHOLDER}([^\s/@]++)(?=@)"
    ),
    CredentialPattern(
        "key",
        SECRET,
        rf"(?<![\w+/])(?=[\w+/]{{32}}){_MIXED_CHARS_LOOKAHEAD}([\w+/]++=*+)",
    ),
    CredentialPattern(
        "user", IDENTIFIER, rf"(?i)(?:{_USER_LABEL}){_ASSIGNMENT}{_VALUE}", 2
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        rf"://{_NOT_PLACEHOLDER}({_USERINFO_CHAR}++)(?=(?::[^\s/@]*+)?@)",
    ),
    CredentialPattern(
        "session", IDENTIFIER, r"(?<![A-Z0-9])(ASIA[A-Z0-9]{16})(?![A-Z0-9])"
    ),
    CredentialPattern(
        "endpoint", ENDPOINT, rf"""://(?:[^\s/@]*+@)?+({_HOST}(?:/[^\s"'<>?;,]*+)?+)"""
    ),
    CredentialPattern(
        "endpoint", ENDPOINT, rf"(?i:{_ENDPOINT_LABEL}){_ASSIGNMENT}({_HOST})(?!://)", 3
    ),
    # XML config elements.
    CredentialPattern(
        "password", SECRET, rf"<(?i:(?:{_SECRET_LABEL}){_XML_ELEMENT_VALUE})", 4
    ),
    CredentialPattern(
        "user", IDENTIFIER, rf"<(?i:(?:{_USER_LABEL}){_XML_ELEMENT_VALUE})", 2
    ),
    CredentialPattern(
        "endpoint", ENDPOINT, rf"<(?i:{_ENDPOINT_LABEL})>\s*+({_HOST})(?=\s*+</)", 3
    ),
    # Command-line options.
    CredentialPattern(
        "password",
        SECRET,
        rf"--(?:passw(?:or)?d|secret|token|api-key){_CLI_ARG_SEPARATOR}{_VALUE}",
        4,
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        rf"--(?:user(?:name)?|login|client-id){_CLI_ARG_SEPARATOR}{_VALUE}",
        2,
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        rf"--(?:{_ENDPOINT_LABEL}){_CLI_ARG_SEPARATOR}({_HOST})(?!://)",
        3,
    ),
    # .netrc entries. The keywords are common English words, so only complete entries match.
    CredentialPattern(
        "password",
        SECRET,
        rf"{_NETRC_MACHINE}{_HOST}\s++login\s++\S++\s++password\s++{_NOT_PLACEHOLDER}(\S++)",
        4,
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        rf"{_NETRC_MACHINE}{_HOST}\s++login\s++{_NOT_PLACEHOLDER}(\S++)(?=\s++password\s)",
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        rf"{_NETRC_MACHINE}({_HOST})(?=\s++login\s++\S++\s++password\s)",
    ),
)
BASE_KINDS = [pattern.kind for pattern in BASE_PATTERNS]
KINDS = list(
    dict.fromkeys(pattern.kind for pattern in (*BASE_PATTERNS, *WEAK_PATTERNS))
)
# Kinds that the text explicitly labels as secrets. An unlabeled hash or key next to an endpoint is usually a checksum.
LABELED_SECRET_KINDS = ("assign", "password")

# A scope ends at a blank line, section header, code fence or horizontal rule, or between two objects in a list.
_SCOPE_BREAK = CredentialPattern(
    BREAK, BREAK, r"(\n[ \t\r]*+(?:\n|\[[^\]\n]*+\]|```|---)|\}\s*+,?\s*+\{)"
)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride on each pass (Hillis and Steele, 1986)."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return bind_once(
        values,
        lambda arr: aggregate(
            sequence(lit(0), length(F.bin(size(arr))) - 1), arr, scan_step
        ),
    )


def _matches(known: CredentialPattern) -> Column:
    """Return `start, rank, end, kind, role` for a pattern's leftmost matches in `text`, dropping those that are too short.

    Offsets are derived by splitting the text on the pattern and summing the lengths of the gaps and matches.
    """
    pattern = lit(known.pattern)
    rank = [*KINDS, BREAK].index(known.kind)

    def build_span(end: Column, match: Column) -> Column:
        start = end - length(match["whole" if known.whole else "value"])
        fields = {
            "start": start,
            "rank": rank,
            "end": end,
            "kind": known.kind,
            "role": known.role,
        }
        span = struct(*(lit(value).alias(name) for name, value in fields.items()))
        return when(length(match["value"]) >= known.least, span)

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.slice(split("text", known.pattern), 1, size(full_matches))
        ends = _prefix_scan(
            zip_with(
                gaps, full_matches, lambda gap, match: length(gap) + length(match)
            ),
            add,
        )
        matches = arrays_zip(
            full_matches.alias("whole"),
            regexp_extract_all("text", pattern, 1).alias("value"),
        )
        return when(
            size(full_matches) > 0, array_compact(zip_with(ends, matches, build_span))
        ).otherwise(array())

    return bind_once(regexp_extract_all("text", pattern, 0), locate_matches)


def _assign_scopes(found: Column) -> Column:
    """Add `scope` and `is_inner` (contained in an earlier secret) to the sorted matches, and drop the scope breaks."""
    scopes = _prefix_scan(
        transform(found, lambda part: (part["role"] == BREAK).cast("int")), add
    )
    secret_ends = transform(
        found, lambda part: when(part["role"] == SECRET, part["end"]).otherwise(0)
    )
    max_prior_ends = F.slice(
        _prefix_scan(array_prepend(secret_ends, 0), greatest), 1, size(found)
    )
    scoped = zip_with(found, scopes, lambda part, scope: part.withField("scope", scope))
    flagged = zip_with(
        scoped,
        max_prior_ends,
        lambda part, end: part.withField("is_inner", part["end"] <= end),
    )
    return F.filter(flagged, lambda part: part["role"] != BREAK)


def _scan_texts(texts: DataFrame) -> DataFrame:
    """Scan the texts and materialize `row, doc_id, parts`.

    Weak identifiers, endpoints and scope breaks are only matched in texts that contain a candidate secret.
    """
    primary_patterns = [
        *BASE_PATTERNS,
        *(pattern for pattern in WEAK_PATTERNS if pattern.role == SECRET),
    ]
    context_patterns = [
        *(pattern for pattern in WEAK_PATTERNS if pattern.role != SECRET),
        _SCOPE_BREAK,
    ]

    def add_context_matches(found: Column) -> Column:
        has_secret = array_contains(found["role"], SECRET)
        return sort_array(
            when(has_secret, concat(found, *map(_matches, context_patterns))).otherwise(
                found
            )
        )

    parts = bind_once(
        bind_once(concat(*map(_matches, primary_patterns)), add_context_matches),
        _assign_scopes,
    ).alias("parts")
    return materialize(
        texts.select(monotonically_increasing_id().alias("row"), "doc_id", parts)
    )


def _link_credentials(scanned: DataFrame, reach: int) -> DataFrame:
    """Return `row, doc_id, secret, identifier, endpoint` for each credential.

    The interval join is implemented as an equi-join on bins of width `reach`. Each secret is therefore only
    compared with the few parts near its start and end, no matter how many its scope or document contains.
    """
    if reach < 1:
        raise ValueError("the reach must be at least one character")

    def explode_bins(parts: DataFrame, name: str, *offsets: str) -> DataFrame:
        bins = array_distinct(
            array(*(expr(f"({offset}) DIV {reach}") for offset in offsets))
        )
        return parts.select(
            "row",
            "doc_id",
            "part.scope",
            col("part").alias(name),
            explode(bins).alias("bin"),
        )

    parts = scanned.selectExpr("row", "doc_id", "explode(parts) AS part").filter(
        "NOT part.is_inner"
    )
    is_secret = col("part.role") == SECRET
    bounds = ("part.start", "part.end")
    secrets = explode_bins(
        parts.filter(is_secret),
        SECRET,
        *bounds,
        f"part.start - {reach}L",
        f"part.end + {reach}L",
    )
    non_secrets = explode_bins(parts.filter(~is_secret), "other", *bounds).drop(
        "doc_id"
    )
    distance = expr("greatest(other.start - secret.end, secret.start - other.end)")
    candidate_pairs = secrets.join(non_secrets, ["row", "scope", "bin"]).filter(
        distance.between(0, reach)
    )
    nearest_by_role = (
        F.min(when(col("other.role") == role, struct(distance, "other")))[
            "other"
        ].alias(role)
        for role in (IDENTIFIER, ENDPOINT)
    )
    is_complete = col(IDENTIFIER).isNotNull() | col("secret.kind").isin(
        *LABELED_SECRET_KINDS
    )
    return (
        candidate_pairs.groupBy("row", "doc_id", SECRET)
        .agg(*nearest_by_role)
        .filter(is_complete)
    )


def _shown(part: Column, *extra_fields: Column) -> Column:
    return when(
        part.isNotNull(),
        struct(
            *(part[name].alias(name) for name in ("kind", "start", "end")),
            *extra_fields,
        ),
    )


def find_credentials(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return `doc_id, secret, identifier, endpoint` per credential, with each part as `kind, start, end` or null.

    A secret forms a credential if it has an identifier, or if its kind is in `LABELED_SECRET_KINDS` and it has an
    endpoint. Linked parts must be in the secret's scope, must not overlap it, and must be within `reach` code points.
    The nearest candidate is used, with ties going to the earlier one. A part contained in an earlier secret, such as
    the hex digits of an assigned token, is not linked separately. Null and duplicate rows are handled as in
    `find_secret_spans`.
    """
    linked = _link_credentials(_scan_texts(select_texts(docs)), reach)
    return linked.select(
        "doc_id",
        *(_shown(col(role)).alias(role) for role in (SECRET, IDENTIFIER, ENDPOINT)),
    )


def _build_spans(scanned: DataFrame, reach: int) -> DataFrame:
    linked_parts = _link_credentials(scanned, reach).select(
        "row", explode(array(SECRET, IDENTIFIER, ENDPOINT)).alias("part")
    )
    base_parts = scanned.selectExpr("row", "explode(parts) AS part").filter(
        col("part.kind").isin(BASE_KINDS)
    )
    all_parts = (
        linked_parts.dropna()
        .withColumn("is_linked", lit(True))
        .union(base_parts.withColumn("is_linked", lit(False)))
    )
    spans = all_parts.groupBy("row", "part").agg(
        bool_or("is_linked").alias("is_linked")
    )
    sortable_span = struct("part", _shown(col("part"), col("is_linked")).alias("span"))
    spans_by_row = spans.groupBy("row").agg(
        sort_array(collect_list(sortable_span))["span"].alias("spans")
    )
    return scanned.join(spans_by_row, "row", "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def find_secret_spans(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return `doc_id, spans` per row, with `kind, start, end, is_linked` spans sorted by start, then `KINDS` order.

    Offsets are in code points, 0-based and end-exclusive. The spans include all `BASE_PATTERNS` matches and
    all parts from `find_credentials`; the latter have `is_linked` set. Spans of different kinds may overlap.
    Null or empty text has no spans. Each row is scanned independently, including duplicate rows and rows with
    null or duplicate ids. Other columns are ignored.
    """
    return _build_spans(_scan_texts(select_texts(docs)), reach)


def redact(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, keep_checksums: bool = True
) -> DataFrame:
    """Replace each span from `find_secret_spans` with a mask like `<password>`, keeping all rows and columns.

    With `keep_checksums`, hex strings that are not part of a credential are not masked. Overlapping spans are
    merged into one mask, named after the earliest span, with ties going to the longest. Text without spans,
    including null, is unchanged.
    """

    def find_spans_to_mask() -> DataFrame:
        spans = _build_spans(
            _scan_texts(
                docs.select(row_key().alias("doc_id"), text_or_empty().alias("text"))
            ),
            reach,
        )
        if keep_checksums:
            spans = spans.withColumn(
                "spans",
                expr("filter(spans, span -> span.is_linked OR span.kind <> 'hex')"),
            )
        return spans.filter("size(spans) > 0").distinct()

    return apply_masks(docs, materialize_result(find_spans_to_mask))
