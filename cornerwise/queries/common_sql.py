"""DuckDB SQL fragments shared by the `*_sql` modules."""

from collections.abc import Iterable

from cornerwise.operators.pages import URL_PATTERNS
from cornerwise.queries import CUTOFF
from cornerwise.schemas import (
    CORNER_PROFILE_SCHEMA,
    CORNERS,
    DIFFERENCES_SCHEMA,
    HEADER_SCHEMA,
    TOTALS_SCHEMA,
    Columns,
    numeric_column_names,
    prefix_columns,
)

BEFORE_CUTOFF = f"scraped_at < TIMESTAMP '{CUTOFF}'"
IS_USABLE_FETCH = "coalesce(status = 200 AND html IS NOT NULL, false)"
_PAGE_KIND_CASES = " ".join(
    f"WHEN url LIKE '%{pattern}%' THEN '{kind}'"
    for kind, pattern in URL_PATTERNS.items()
)
PAGE_KIND_EXPR = f"CASE {_PAGE_KIND_CASES} ELSE 'other' END"


def latest_scrape_sql(table: str, key: str, where: str = "true") -> str:
    """Build a subquery that selects the latest scrape for each key."""
    order_by = "scraped_at DESC, scrape_id DESC"
    return f"(FROM {table} WHERE {where} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def normalize_nulls_sql(schema: Columns, null_tokens: Iterable[str] = ("",)) -> str:
    """Build a select list that replaces NaN and any of the `null_tokens` with null."""
    # DuckDB evaluates comparisons against Parquet statistics, which exclude NaN; `isnan` checks the actual value.
    null_checks = {
        "double": "isnan({})",
        "string": f"list_contains({list(null_tokens)}, {{}})",
    }
    return ", ".join(
        (
            f"if({null_checks[dtype].format(name)}, NULL, {name}) AS {name}"
            if dtype in null_checks
            else name
        )
        for name, dtype in schema.items()
    )


def double_array_sql(columns: Iterable[str]) -> str:
    """Build a list expression of the given columns cast to double."""
    return "[" + ", ".join(f"{name}::DOUBLE" for name in columns) + "]"


PACKED_CORNERS = ", ".join(
    [*HEADER_SCHEMA]
    + [
        f"""{double_array_sql(prefix_columns(f"{corner}_fight", TOTALS_SCHEMA))} AS {corner}_totals,
        {double_array_sql(numeric_column_names(prefix_columns(corner, CORNER_PROFILE_SCHEMA)))} AS {corner}_profile, {corner}_stance"""
        for corner in CORNERS
    ]
)
PACKED_MATCHUP = (
    f"{PACKED_CORNERS}, {double_array_sql(DIFFERENCES_SCHEMA)} AS differences"
)
