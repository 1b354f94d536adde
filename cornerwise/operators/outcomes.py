"""Aggregate bout outcomes by reach, stance and weight class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from cornerwise.functions.missing import normalize_nulls
from cornerwise.operators.medians import compute_exact_medians
from cornerwise.schemas import STANCES, UNKNOWN_STANCE
from cornerwise.sources.folders import materialize


def reach_advantage_by_class(matchups: DataFrame) -> DataFrame:
    """Compute the longer-reach fighter's win rate per weight class, over decided bouts where the reaches differ."""
    eligible_bouts = matchups.filter(
        "winner IN ('Red', 'Blue') AND red_reach_cm <> blue_reach_cm"
    )
    class_counts = eligible_bouts.groupBy("weight_class").agg(
        expr("count(*) AS bouts"),
        expr(
            "count_if((winner = 'Red') = (red_reach_cm > blue_reach_cm)) AS longer_reach_wins"
        ),
    )
    return class_counts.selectExpr("*", "longer_reach_wins / bouts AS win_rate")


def stance_win_rates(matchups: DataFrame) -> DataFrame:
    """Return the bout count, wins by corner and red win rate in decided bouts for each pair of stances."""
    stance_counts = (
        matchups.fillna(UNKNOWN_STANCE, list(STANCES))
        .groupBy(*STANCES)
        .agg(
            expr("count(*) AS bouts"),
            expr("count_if(winner = 'Red') AS red_wins"),
            expr("count_if(winner = 'Blue') AS blue_wins"),
        )
    )
    return stance_counts.selectExpr(
        "*", "try_divide(red_wins, red_wins + blue_wins) AS red_win_rate"
    )


def outcome_rollup(bouts: DataFrame) -> DataFrame:
    """Roll up label balance and finish statistics from gender, class and method (`level` 3) to the grand total (0).

    Bouts are pre-aggregated by group and duration. Both subtotals and exact medians are derived from
    those counts, so no task has to hold all of a group's bouts.
    """
    dimensions = ["gender", "weight_class", "method"]
    agg_exprs = {
        "bouts": "count(*)",
        "red_wins": "count_if(winner = 'Red')",
        "blue_wins": "count_if(winner = 'Blue')",
        "title_bouts": "count_if(is_title_bout = 1)",
        "finish_rounds": "sum(finish_round)",
    }
    base_counts = (
        normalize_nulls(bouts)
        .groupBy(*dimensions, col("fight_duration_seconds").alias("clock"))
        .agg(*(expr(f"{agg_sql} AS {name}") for name, agg_sql in agg_exprs.items()))
    )
    sums = [F.sum(name).alias(name) for name in agg_exprs]
    grouping_sets = [
        [*dimensions[:depth], "clock"] for depth in range(len(dimensions) + 1)
    ]
    level = expr(f"{len(dimensions)} - bit_count(grouping_id()) AS level")
    duration_counts = base_counts.groupingSets(grouping_sets, *dimensions, "clock").agg(
        level, *sums
    )
    duration_counts = materialize(
        duration_counts.select(
            struct("level", *dimensions).alias("group"), "clock", *agg_exprs
        )
    )
    group_stats = (
        duration_counts.groupBy("group")
        .agg(*sums)
        .join(
            compute_exact_medians(duration_counts, "group", "clock", "bouts"),
            "group",
            "left",
        )
    )
    return group_stats.selectExpr(
        "group.*",
        "bouts",
        "red_wins",
        "blue_wins",
        "bouts - red_wins - blue_wins AS undecided",
        "title_bouts",
        "finish_rounds / bouts AS mean_finish_round",
        "median AS median_clock_seconds",
    )
