"""Convert parsed pages to typed fighter and bout records.

Parse errors never fail the job. Each record has a `fault` column, which is null for a valid page and otherwise names
the first missing or unparsable field. Use `filter_valid_records` and `filter_malformed_records` to split on it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, size, when

from cornerwise.functions import bout_values, profile_values
from cornerwise.functions.text import null_if_empty
from cornerwise.schemas import (
    CORNER_TOTALS_SCHEMA,
    BOUT_SCHEMA,
    BOUT_URLS_SCHEMA,
    CORNERS,
    HEADER_SCHEMA,
    PROFILE_SCHEMA,
    RATES_SCHEMA,
)


def extract_profile_fields(pages: DataFrame) -> DataFrame:
    """Extract the raw name, record and list items from each fighter page."""
    return pages.filter("kind = 'fighter'").selectExpr(
        "url AS fighter_url",
        "get(names, 0) AS name",
        "get(records, 0) AS record",
        "list_items",
    )


def extract_bout_fields(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Extract the fighter links, raw header text and totals cells from each bout page."""
    return pages.filter("kind = 'bout'").selectExpr(
        "url AS fight_url",
        *passthrough_columns,
        "nullif(get(person_hrefs, 0), '') AS red_url",
        "nullif(get(person_hrefs, 1), '') AS blue_url",
        "get(event_names, 0) AS event_name",
        "names",
        "statuses",
        "coalesce(get(titles, 0), '') AS title",
        "get(methods, 0) AS method",
        "details",
        f"slice(cells, 1, {bout_values.TOTALS_CELLS}) AS cells",
    )


def parse_fighter_records(fields: DataFrame, as_of: date) -> DataFrame:
    """Parse the 16 profile columns from `extract_profile_fields` output, computing ages on the `as_of` date."""
    items = col("list_items")
    parsed = fields.withColumns(
        profile_values.record_counts(col("record"))
        | profile_values.body_metrics(items)
        | profile_values.career_rates(items)
        | {"age": profile_values.age_as_of(items, as_of)}
        | {
            name: profile_values.item_value(items, name)
            for name in ("reach", "birth_date")
        }
    )
    fault = _first_failed_check(
        _null_checks("name", "wins", "losses", *RATES_SCHEMA)
        | {
            "reach": f"reach_cm IS NULL AND reach <> '{profile_values.NOT_KNOWN}'",
            "birth_date": f"age IS NULL AND birth_date <> '{profile_values.NOT_KNOWN}'",
        }
    )
    validated = parsed.withColumns({"fault": fault, "name": null_if_empty(col("name"))})
    return _select_with_pushdown_barrier(
        validated, "fighter_url", *PROFILE_SCHEMA, "fault"
    )


def parse_bout_headers(fields: DataFrame) -> DataFrame:
    """Parse the 12 header columns from `extract_bout_fields` output, ignoring the totals cells."""
    return _select_with_pushdown_barrier(
        _add_header_columns(fields),
        "fight_url",
        *HEADER_SCHEMA,
        "header_fault AS fault",
    )


def parse_corner_totals(fields: DataFrame) -> DataFrame:
    """Parse the 26 totals from `extract_bout_fields` output, ignoring the header. They are null without a totals table."""
    return _select_with_pushdown_barrier(
        _add_totals_columns(fields),
        "fight_url",
        *CORNER_TOTALS_SCHEMA,
        "totals_fault AS fault",
    )


def parse_bout_records(fields: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the URLs, header and totals from `extract_bout_fields` output."""
    parsed = _add_totals_columns(_add_header_columns(fields))
    return _select_with_pushdown_barrier(
        parsed,
        *passthrough_columns,
        *BOUT_URLS_SCHEMA,
        *BOUT_SCHEMA,
        "coalesce(header_fault, totals_fault) AS fault",
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation, without the `fault` column."""
    return records.filter("fault IS NULL").drop("fault")


def filter_malformed_records(records: DataFrame, url_col: str) -> DataFrame:
    """Return `url, fault` for the records that failed validation."""
    return records.filter("fault IS NOT NULL").selectExpr(f"{url_col} AS url", "fault")


def parse_valid_bouts(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse bout pages into records, dropping malformed ones."""
    return filter_valid_records(
        parse_bout_records(
            extract_bout_fields(pages, *passthrough_columns), *passthrough_columns
        )
    )


def parse_valid_profiles(pages: DataFrame, as_of: date) -> DataFrame:
    """Parse fighter pages into profiles, dropping malformed ones."""
    return filter_valid_records(
        parse_fighter_records(extract_profile_fields(pages), as_of)
    )


def _select_with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Select through a generator to block predicate pushdown, which would copy the parsing expressions into filters."""
    return df.selectExpr(f"inline(array(struct({', '.join(columns)})))")


def _add_header_columns(fields: DataFrame) -> DataFrame:
    size_checks = {
        "names": "size(names) < 2",
        "statuses": "size(statuses) < 2",
        "details": "size(details) < 4",
    }
    parsed = fields.withColumns(
        {
            "header_fault": _first_failed_check(
                _null_checks("event_name", "method") | size_checks
            ),
            "event_name": null_if_empty(col("event_name")),
            "red_fighter_name": null_if_empty(get("names", 0)),
            "blue_fighter_name": null_if_empty(get("names", 1)),
            "winner": bout_values.bout_outcome(col("statuses")),
            **bout_values.bout_class(col("title")),
            **bout_values.bout_finish(col("method"), col("details")),
        }
    )
    parse_fault = _first_failed_check(
        _null_checks("finish_round", "fight_duration_seconds")
    )
    return parsed.withColumn("header_fault", coalesce("header_fault", parse_fault))


def _add_totals_columns(fields: DataFrame) -> DataFrame:
    parsed_columns, derived_columns = {}, {}
    for corner in CORNERS:
        cells = bout_values.corner_cells(col("cells"), corner)
        values = bout_values.corner_counts(cells) | {
            "significant_strike_accuracy": bout_values.printed_accuracy(
                cells["significant_strike_accuracy"]
            ),
            "takedown_accuracy": bout_values.printed_accuracy(
                cells["takedown_accuracy"]
            ),
            "control_time_seconds": bout_values.control_time(cells["control_time"]),
        }
        parsed_columns |= {
            f"{corner}_fight_{name}": value for name, value in values.items()
        }
        derived_columns[f"{corner}_fight_total_strike_accuracy"] = (
            bout_values.computed_accuracy(
                col(f"{corner}_fight_total_strikes_landed"),
                col(f"{corner}_fight_total_strikes_attempted"),
            )
        )
    checks = {"cells": f"size(cells) < {bout_values.TOTALS_CELLS}"} | _null_checks(
        *parsed_columns
    )
    fault = when(size("cells") >= bout_values.FEWEST_CELLS, _first_failed_check(checks))
    return fields.withColumns(parsed_columns).withColumns(
        derived_columns | {"totals_fault": fault}
    )


def _null_checks(*columns: str) -> dict[str, str]:
    return {name: f"{name} IS NULL" for name in columns}


def _first_failed_check(conditions: dict[str, str]) -> Column:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return expr(f"CASE {when_clauses} END")
