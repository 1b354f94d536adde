"""Fighter records, career rates and form, derived from bout data rather than profile pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, expr

from cornerwise.operators.skew import HotKeys
from cornerwise.operators.timelines import (
    prior_count,
    prior_sum,
    prior_value,
    prior_values,
    add_prior_aggregates,
)
from cornerwise.schemas import CORNER_TOTALS_SCHEMA, CORNERS

COUNTED_TOTALS = [
    name for name, dtype in CORNER_TOTALS_SCHEMA.items() if dtype == "int"
]
SECONDS_PER_ROUND = 300
MINUTES_PER_AVERAGE = 15
RECENT_BOUTS = 3


def appearances(
    bouts: DataFrame, passthrough_cols: Sequence[str] = (), totals: Sequence[str] = ()
) -> DataFrame:
    """Unpivot bouts into one row per corner with a non-null URL, from that fighter's perspective.

    The output columns are `passthrough_cols`, `corner, fighter_url, won, lost`, and `own_<total>` and
    `other_<total>` for each of `totals`.
    """

    def corner_struct_sql(corner: str, opponent: str) -> str:
        fields = [
            f"'{corner}' AS corner",
            f"{corner}_url AS fighter_url",
            f"winner <=> '{corner.title()}' AS won",
            f"winner <=> '{opponent.title()}' AS lost",
            *(f"{corner}_fight_{total} AS own_{total}" for total in totals),
            *(f"{opponent}_fight_{total} AS other_{total}" for total in totals),
        ]
        return f"struct({', '.join(fields)})"

    unpivot_sql = f"inline(array({corner_struct_sql(*CORNERS)}, {corner_struct_sql(*reversed(CORNERS))}))"
    return bouts.selectExpr(*passthrough_cols, unpivot_sql).filter(
        "fighter_url IS NOT NULL"
    )


def career_rates(bouts: DataFrame) -> DataFrame:
    """Compute each fighter's eight career rates as ratios of sums over their bouts with complete totals."""
    totals = [
        "significant_strikes_landed",
        "significant_strikes_attempted",
        "takedowns_landed",
        "takedowns_attempted",
        "submission_attempts",
    ]
    complete_df = bouts.dropna(subset=COUNTED_TOTALS).withColumn(
        "seconds",
        expr(f"(finish_round - 1L) * {SECONDS_PER_ROUND} + fight_duration_seconds"),
    )
    sums_df = (
        appearances(complete_df, ["seconds"], totals)
        .groupBy("fighter_url")
        .agg(
            expr("count(*) AS appearances"),
            expr("sum(seconds) / 60 AS minutes"),
            *(
                expr(f"sum({side}_{total}) AS {side}_{total}")
                for side in ("own", "other")
                for total in totals
            ),
        )
    )
    ratios = {
        "significant_strikes_landed_per_minute": (
            "own_significant_strikes_landed",
            "minutes",
        ),
        "significant_strike_accuracy": (
            "own_significant_strikes_landed",
            "own_significant_strikes_attempted",
        ),
        "significant_strikes_absorbed_per_minute": (
            "other_significant_strikes_landed",
            "minutes",
        ),
        "significant_strike_defense": (
            "other_significant_strikes_attempted - other_significant_strikes_landed",
            "other_significant_strikes_attempted",
        ),
        "takedown_average": (
            f"{MINUTES_PER_AVERAGE} * own_takedowns_landed",
            "minutes",
        ),
        "takedown_accuracy": ("own_takedowns_landed", "own_takedowns_attempted"),
        "takedown_defense": (
            "other_takedowns_attempted - other_takedowns_landed",
            "other_takedowns_attempted",
        ),
        "submission_average": (
            f"{MINUTES_PER_AVERAGE} * own_submission_attempts",
            "minutes",
        ),
    }
    rate_exprs = [
        f"try_divide({dividend}, {divisor}) AS {name}"
        for name, (dividend, divisor) in ratios.items()
    ]
    return sums_df.selectExpr("fighter_url", "appearances", "minutes", *rate_exprs)


def compute_pre_bout_form(
    bouts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute each fighter's record, win streak, time since last bout and recent strike margin before each bout.

    Bouts are ordered by `first_seen` and only earlier bouts are aggregated, which prevents target leakage.
    """
    valid_bouts = bouts.filter("(red_url = blue_url) IS NOT TRUE")
    appearances_df = appearances(
        valid_bouts, ["fight_url", "first_seen"], ["significant_strikes_landed"]
    )
    strike_margin = expr(
        "bigint(own_significant_strikes_landed) - other_significant_strikes_landed"
    )
    history_df = add_prior_aggregates(
        appearances_df,
        ["fighter_url"],
        ["first_seen", "fight_url"],
        {
            "prior_bouts": prior_count(),
            "prior_wins": prior_sum(col("won")),
            "prior_losses": prior_sum(col("lost")),
            "last_seen": prior_value(col("first_seen")),
            "margins": prior_values(strike_margin, RECENT_BOUTS),
        },
        {"wins_at_last_setback": prior_value(expr("IF(won, NULL, prior_wins)"))},
        hot=hot_keys,
    )
    return history_df.withColumn("margins", array_compact("margins")).selectExpr(
        "fight_url",
        "corner",
        "fighter_url",
        "prior_bouts",
        "prior_wins",
        "prior_losses",
        "prior_wins - coalesce(wins_at_last_setback, 0) AS win_streak",
        "bigint(first_seen - last_seen) AS seconds_since_last",
        "try_divide(aggregate(margins, 0L, (sum, margin) -> sum + margin), size(margins)) AS recent_strike_margin",
    )
