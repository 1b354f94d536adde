"""Join fighter profiles to bouts and compute the differences between corners."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cornerwise.functions.missing import normalize_nulls
from cornerwise.operators.latest import get_latest_bout_values
from cornerwise.operators.skew import HotKeys, detect_hot_keys, salted_join
from cornerwise.operators.timelines import as_of_join
from cornerwise.schemas import (
    BOUT_URLS_SCHEMA,
    BOUT_WITH_PROFILES_SCHEMA,
    COMPARED_COLUMNS,
    CORNER_PROFILE_SCHEMA,
    CORNERS,
    DIFFERENCES_SCHEMA,
    HEADER_SCHEMA,
    PROFILE_SCHEMA,
    PROFILE_SOURCE_COLUMNS,
    SCRAPE_ORDER,
    TOTALS_SCHEMA,
    numeric_column_names,
    prefix_columns,
)
from cornerwise.sources.folders import materialize


def corner_select_exprs(
    corner: str,
    available_columns: Collection[str] = tuple(PROFILE_SCHEMA),
    qualifier: str = "",
) -> list[str]:
    """Build SQL expressions that rename and reorder the available profile columns to match a corner's schema."""
    source_columns = {
        name: PROFILE_SOURCE_COLUMNS.get(name, name) for name in CORNER_PROFILE_SCHEMA
    }
    return [
        f"{qualifier}{source} AS {corner}_{name}"
        for name, source in source_columns.items()
        if source in available_columns
    ]


def explode_fighter_urls(bouts: DataFrame) -> DataFrame:
    """Return one `fighter_url` row per bout and corner."""
    return bouts.selectExpr("explode(array(red_url, blue_url)) AS fighter_url")


def order_matchup_columns(df: DataFrame) -> DataFrame:
    """Reorder columns: extra columns first, then URLs, header, red totals and profile, blue totals and profile."""
    input_columns = df.columns
    matchup_schema = BOUT_URLS_SCHEMA | BOUT_WITH_PROFILES_SCHEMA
    extra_columns = [name for name in input_columns if name not in matchup_schema]
    return df.selectExpr(
        *extra_columns, *(name for name in matchup_schema if name in input_columns)
    )


def join_profiles(
    bouts: DataFrame, profiles: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join `profiles` on `red_url` and `blue_url`. `profiles` must have one row per `fighter_url`.

    A missing profile leaves that corner's profile columns null and does not affect other rows.
    """
    hot_keys = (
        detect_hot_keys(explode_fighter_urls(bouts)) if hot_keys is None else hot_keys
    )
    joined = bouts
    for corner in CORNERS:
        corner_profiles = profiles.selectExpr(
            f"fighter_url AS {corner}_url",
            *corner_select_exprs(corner, profiles.columns),
        )
        joined = salted_join(joined, corner_profiles, f"{corner}_url", hot=hot_keys)
    return order_matchup_columns(joined)


def add_corner_differences(
    df: DataFrame, names: Iterable[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Add `<name>_difference` (red minus blue) for each name that has a column in both corners."""
    input_columns = set(df.columns)
    paired_names = [
        name for name in names if {f"red_{name}", f"blue_{name}"} <= input_columns
    ]
    return df.selectExpr(
        "*",
        *(
            f"try_subtract(red_{name}, blue_{name}) AS {name}_difference"
            for name in paired_names
        ),
    )


def build_matchup_table(
    bouts: DataFrame, profiles: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the key columns of `bouts` and the 94 matchup columns."""
    return add_corner_differences(join_profiles(bouts, profiles, hot_keys))


def join_profiles_as_of(
    bout_scrapes: DataFrame, profile_scrapes: DataFrame
) -> DataFrame:
    """Join each bout to the latest profiles scraped strictly before its `first_seen` timestamp.

    Current career statistics include the bout's own result. Point-in-time profiles do not, which avoids
    target leakage in predictions.
    """
    bouts = get_latest_bout_values(
        bout_scrapes, "red_url", "blue_url", "winner", first_seen=F.min("scraped_at")
    )
    bout_columns = ["fight_url", "first_seen", "red_url", "blue_url", "winner"]
    profiles = normalize_nulls(profile_scrapes.drop("name"), keep=["fighter_url"])
    hot_keys = detect_hot_keys(
        explode_fighter_urls(bout_scrapes).union(profile_scrapes.select("fighter_url"))
    )
    if hot_keys:
        # Splitting hot keys into time ranges scans the bouts several times; materialize to avoid repeating the shuffle.
        bouts = materialize(bouts.select(*bout_columns))
    # Unpivot to one row per corner, with `winner` on the red row only. The rows are pivoted back after the join.
    corners = bouts.selectExpr(
        "fight_url",
        "first_seen",
        "stack(2, 'red', red_url, winner, 'blue', blue_url, NULL) AS (corner, fighter_url, winner)",
    )
    matched = as_of_join(
        corners, profiles, "fighter_url", "first_seen", SCRAPE_ORDER, hot=hot_keys
    )
    matched = matched.withColumn("match", col("match").dropFields("scraped_at"))

    def first_for_corner(corner: str, column: str) -> Column:
        return expr(f"first({column}) FILTER (WHERE corner = '{corner}')")

    pivoted = matched.groupBy("fight_url").agg(
        *(
            first_for_corner("red", name).alias(name)
            for name in ("first_seen", "winner")
        ),
        *(
            first_for_corner(corner, "fighter_url").alias(f"{corner}_url")
            for corner in CORNERS
        ),
        *(first_for_corner(corner, "match").alias(corner) for corner in CORNERS),
    )
    return pivoted.selectExpr(
        *bout_columns,
        *(f"{corner}.scrape_id AS {corner}_scrape_id" for corner in CORNERS),
        *(
            column
            for corner in CORNERS
            for column in corner_select_exprs(corner, qualifier=f"{corner}.")
        ),
    )


def pack_matchups(
    matchups: DataFrame, *keys: str, trailing: Iterable[str] = ()
) -> DataFrame:
    """Return a compact matchup table: `keys`, the header, and the numeric columns packed into arrays of doubles."""

    def double_array_sql(names: Iterable[str], alias: str) -> str:
        return f"array({', '.join(f'double({name})' for name in names)}) AS {alias}"

    columns = [*keys, *HEADER_SCHEMA]
    for corner in CORNERS:
        columns.append(
            double_array_sql(
                prefix_columns(f"{corner}_fight", TOTALS_SCHEMA), f"{corner}_totals"
            )
        )
        columns.append(
            double_array_sql(
                numeric_column_names(prefix_columns(corner, CORNER_PROFILE_SCHEMA)),
                f"{corner}_profile",
            )
        )
        columns.append(f"{corner}_stance")
    if set(DIFFERENCES_SCHEMA) <= set(matchups.columns):
        columns.append(double_array_sql(DIFFERENCES_SCHEMA, "differences"))
    return matchups.selectExpr(*columns, *trailing)
