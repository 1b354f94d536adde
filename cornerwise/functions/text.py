"""Parse values from scraped text. Malformed input returns null instead of raising an error."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    from_json,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    try_add,
    try_multiply,
)

# All Unicode whitespace, including the non-breaking space. Spark's `trim` only removes ASCII spaces.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def strip_label(text: Column, label: str) -> Column:
    """Remove the label and surrounding whitespace from a string like ``Referee: A. Name``."""
    return strip(replace(text, lit(label)))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def extract_number(text: Column, pattern: str, dtype: str, group: int = 1) -> Column:
    """Cast a capture group of the first match to the numeric type `dtype`. Return null if nothing matches."""
    return regexp_extract(text, pattern, group).try_cast(dtype)


def template_to_regex(template: str) -> str:
    """Convert a template like ``{int}:{int}`` to an anchored regex with one capture group per number.

    Whitespace is allowed around each `{int}` or `{decimal}`.
    """
    return (
        r"(?sU)\A"
        + template.format(
            int=rf"\s*({INTEGER_PATTERN})\s*", decimal=rf"\s*({DECIMAL_PATTERN})\s*"
        )
        + r"\z"
    )


def to_int(text: Column) -> Column:
    """Parse the entire string as an integer."""
    return extract_number(text, template_to_regex("{int}"), "int")


def to_double(text: Column) -> Column:
    """Parse the entire string as a double. Unlike a cast, this rejects `NaN` and `1d`."""
    return extract_number(text, template_to_regex("{decimal}"), "double")


def percent_to_fraction(text: Column) -> Column:
    """Convert a percentage like ``48%`` to a fraction."""
    return extract_number(text, template_to_regex("{decimal}%*"), "double") / 100


def clock_to_seconds(text: Column) -> Column:
    """Convert a duration like ``4:20`` to seconds."""
    minutes, seconds = (
        extract_number(text, template_to_regex("{int}:{int}"), "int", group)
        for group in (1, 2)
    )
    return try_add(try_multiply(minutes, lit(60)), seconds)


def lines(text: Column) -> Column:
    """Split a string into lines on LF, CRLF or CR. A trailing newline does not add an empty line."""
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n)?"), 1)


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant array of arbitrary strings from a single literal, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
