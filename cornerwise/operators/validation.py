"""Data quality checks for bout links, bout statistics and profile freshness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cornerwise.functions.missing import normalize_nulls
from cornerwise.operators.careers import appearances
from cornerwise.operators.matchups import explode_fighter_urls
from cornerwise.operators.skew import HotKeys, detect_hot_keys, salted_join
from cornerwise.schemas import CORNER_TOTALS_SCHEMA, CORNERS


def _either_corner_sql(*conditions: str) -> str:
    """Combine the conditions with OR across both corners, replacing `@` with each corner's totals column prefix."""
    return " OR ".join(
        condition.replace("@", f"{corner}_fight_")
        for corner in CORNERS
        for condition in conditions
    )


# Maps each rule to the SQL predicate that detects a violation. A comparison with null is not a violation.
VALIDATION_RULES = {
    "missing_link": "red_url IS NULL OR blue_url IS NULL",
    "same_fighter": "red_url = blue_url",
    "no_profile": " OR ".join(
        f"({corner}_url IS NOT NULL AND {corner}_known IS NULL)" for corner in CORNERS
    ),
    "no_totals": f"coalesce({', '.join(CORNER_TOTALS_SCHEMA)}) IS NULL",
    "landed_over_attempted": _either_corner_sql(
        "@significant_strikes_landed > @significant_strikes_attempted",
        "@total_strikes_landed > @total_strikes_attempted",
        "@takedowns_landed > @takedowns_attempted",
    ),
    "significant_over_total": _either_corner_sql(
        "@significant_strikes_landed > @total_strikes_landed",
        "@significant_strikes_attempted > @total_strikes_attempted",
    ),
    "accuracy_range": _either_corner_sql(
        "@significant_strike_accuracy NOT BETWEEN 0 AND 1",
        "@total_strike_accuracy NOT BETWEEN 0 AND 1",
        "@takedown_accuracy NOT BETWEEN 0 AND 1",
    ),
    "round_over_limit": "finish_round > total_rounds",
}


def find_rule_violations(
    bouts: DataFrame, profiles: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return `fight_url, rule` for each rule a bout violates. `profiles` may contain duplicate fighters."""
    hot = detect_hot_keys(explode_fighter_urls(bouts)) if hot is None else hot
    profile_urls = profiles.select("fighter_url").distinct()
    bouts_to_check = normalize_nulls(bouts, empty_texts=False)
    for corner in CORNERS:
        corner_lookup = profile_urls.selectExpr(
            f"fighter_url AS {corner}_url", f"true AS {corner}_known"
        )
        bouts_to_check = salted_join(
            bouts_to_check, corner_lookup, f"{corner}_url", hot=hot
        )
    violations_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in VALIDATION_RULES.items()
    )
    return bouts_to_check.selectExpr(
        "fight_url", f"explode(array({violations_sql})) AS rule"
    ).filter("rule IS NOT NULL")


def find_stale_profiles(bouts: DataFrame, profile_scrapes: DataFrame) -> DataFrame:
    """Return fighters whose profile was never scraped, or was last scraped before their latest bout's `first_seen`.

    Their career statistics do not include that bout, so only their pages need to be refetched.
    """
    last_bout_times = (
        appearances(bouts, ["first_seen"])
        .groupBy("fighter_url")
        .agg(F.max("first_seen").alias("last_bout_at"))
    )
    last_scrape_times = profile_scrapes.groupBy("fighter_url").agg(
        F.max("scraped_at").alias("last_scraped_at")
    )
    return last_bout_times.join(last_scrape_times, "fighter_url", "left").filter(
        "(last_scraped_at >= last_bout_at) IS NOT TRUE"
    )


def count_violations_per_rule(violations: DataFrame, bouts: DataFrame) -> DataFrame:
    """Return `rule, findings, bouts_checked` for every rule, including those with no violations."""
    checked_bouts = (
        bouts.select("fight_url").distinct().selectExpr("string(NULL) AS rule")
    )
    counts = (
        violations.select("rule")
        .union(checked_bouts)
        .agg(
            expr("count_if(rule IS NULL) AS bouts_checked"),
            *(
                expr(f"count_if(rule = '{rule}') AS {rule}")
                for rule in VALIDATION_RULES
            ),
        )
    )
    return counts.unpivot(
        "bouts_checked", list(VALIDATION_RULES), "rule", "findings"
    ).select("rule", "findings", "bouts_checked")
