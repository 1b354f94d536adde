"""Bradley-Terry model: a fighter with strength s beats one with strength t with probability s / (s + t)."""

import math
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from cornerwise.operators.skew import HotKeys, detect_hot_keys, salted_join
from cornerwise.sources.folders import materialize, release

# Pseudo-count of wins, and of losses, that every fighter gets against an opponent of strength 1. This prior
# keeps the strengths of undefeated fighters finite and puts disconnected components on a common scale.
PRIOR_WINS = 2

ACCELERATION_HISTORY_SIZE = 8
MAX_EXTRAPOLATION = 3
# Anderson acceleration does not reduce the error monotonically. Fail after this many iterations without a new minimum.
MAX_STALLED_ITERATIONS = 100


def fighter_strengths(bouts: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Fit the model to decided bouts between distinct fighters and return `fighter_url, wins, losses, strength`.

    Each iteration applies the fixed-point update of Newman (2023) to the log strengths, using a join and
    an aggregate. Recent updates are then combined by Anderson acceleration (Anderson, 1965), which needs
    only the inner products of their steps. Iteration stops once the relative error of every strength is
    bounded by `tolerance`, and raises `ArithmeticError` only if that bound stops decreasing.
    """
    fighter_records, results = _index_fighters(bouts)
    hot = detect_hot_keys(results.selectExpr("explode(array(victor, loser)) AS id"))
    fighters = fighter_records.selectExpr(
        "id",
        f"ln((wins + {PRIOR_WINS}) / (losses + {PRIOR_WINS})) AS rating",
        "CAST(array() AS array<struct<step: double, target: double>>) AS updates",
    )
    best_error = math.inf
    best_iteration = 0
    materialized = []
    for iteration in count():
        history_size = min(iteration + 1, ACCELERATION_HISTORY_SIZE)
        inner_products_sql = ", ".join(
            f"sum(weight * updates[{i}].step * updates[{j}].step)"
            for i, j in zip(*np.triu_indices(history_size))
        )
        metrics = Observation()
        updated = _add_rating_update(fighters, results, hot).observe(
            metrics,
            expr("coalesce(max(error_bound), 0) AS error"),
            expr(f"array({inner_products_sql}) AS products"),
        )
        fighters = materialize(updated.select("id", "rating", "updates"))
        release(*materialized)
        materialized = [fighters]
        if metrics.get["error"] <= tolerance:
            release(results)
            return fighter_records.join(fighters, "id").selectExpr(
                "fighter_url", "wins", "losses", "exp(rating) AS strength"
            )
        best_error, best_iteration = min(
            (best_error, best_iteration), (metrics.get["error"], iteration)
        )
        if iteration - best_iteration >= MAX_STALLED_ITERATIONS:
            raise ArithmeticError(
                f"the error of the strengths stopped falling at {best_error:.3g}"
            )
        weights = _solve_mixing_weights(metrics.get["products"], history_size)
        weighted_sum_sql = " + ".join(
            f"{weight!r}d * updates[{i}].target" for i, weight in enumerate(weights)
        )
        lower_bound, upper_bound = (
            f"updates[0].target {sign} {MAX_EXTRAPOLATION}" for sign in "-+"
        )
        fighters = fighters.withColumn(
            "rating",
            expr(f"least(greatest({weighted_sum_sql}, {lower_bound}), {upper_bound})"),
        )


def _index_fighters(bouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return win-loss records with a numeric `id`, and `victor, loser, bouts` keyed by those IDs for cheaper shuffles."""
    decided_bouts = bouts.filter(
        "winner IN ('Red', 'Blue') AND red_url <> blue_url"
    ).selectExpr(
        "IF(winner = 'Red', red_url, blue_url) AS victor_url",
        "IF(winner = 'Red', blue_url, red_url) AS loser_url",
    )
    results = materialize(
        decided_bouts.groupBy("victor_url", "loser_url").agg(
            F.count("*").alias("bouts")
        )
    )
    fighter_results = results.selectExpr(
        "stack(2, victor_url, bouts, 0L, loser_url, 0L, bouts) AS (fighter_url, wins, losses)"
    )
    fighter_records = fighter_results.groupBy("fighter_url").agg(
        F.sum("wins").alias("wins"), F.sum("losses").alias("losses")
    )
    fighter_records = materialize(
        fighter_records.withColumn("id", monotonically_increasing_id())
    )
    hot = detect_hot_keys(fighter_results.select("fighter_url"))
    for role in ("victor", "loser"):
        ids = fighter_records.selectExpr(f"fighter_url AS {role}_url", f"id AS {role}")
        results = salted_join(results, ids, f"{role}_url", "inner", hot)
    return fighter_records, materialize(results.select("victor", "loser", "bouts"))


def _add_rating_update(
    fighters: DataFrame, results: DataFrame, hot: HotKeys
) -> DataFrame:
    """Prepend each fighter's next update to `updates` and compute an error bound for `rating`."""
    for role in ("victor", "loser"):
        ratings = fighters.selectExpr(f"id AS {role}", f"rating AS {role}_rating")
        results = salted_join(results, ratings, role, "inner", hot)
    # `surprise` is the residual, observed minus expected wins. At the optimum, a fighter's win and loss residuals balance.
    residuals = results.selectExpr(
        "victor", "loser", "bouts / (1 + exp(victor_rating - loser_rating)) AS surprise"
    )
    residual_sums = (
        residuals.selectExpr(
            "stack(2, victor, surprise, 0d, loser, 0d, surprise) AS (id, up, down)"
        )
        .groupBy("id")
        .agg(expr("sum(up) AS up"), expr("sum(down) AS down"))
    )
    gradient_terms = fighters.join(residual_sums, "id").selectExpr(
        *fighters.columns,
        f"up + {PRIOR_WINS} / (1 + exp(rating)) AS up",
        f"down + {PRIOR_WINS} / (1 + exp(-rating)) AS down",
    )
    update_sql = "struct(ln(up / down) AS step, rating + ln(up / down) AS target)"
    # The prior gives a lower bound on the curvature of the log-likelihood, which in turn bounds the error.
    curvature_sql = f"{PRIOR_WINS} / (1 + cosh(rating))"
    return gradient_terms.selectExpr(
        "id",
        "rating",
        f"slice(concat(array({update_sql}), updates), 1, {ACCELERATION_HISTORY_SIZE}) AS updates",
        "up + down AS weight",
        f"abs(up - down) / ({curvature_sql}) AS error_bound",
    )


def _solve_mixing_weights(inner_products: list[float], size: int) -> list[float]:
    """Return the weights, summing to 1, that minimize the norm of the weighted sum of the last `size` steps."""
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = inner_products
    gram += np.triu(gram, 1).T
    norms = np.sqrt(np.diag(gram))
    weights = (
        np.linalg.solve(gram / np.outer(norms, norms) + 1e-10 * np.eye(size), 1 / norms)
        / norms
    )
    return (weights / weights.sum()).tolist()
