"""Forecasting models that use only the two fighters' profiles, so they can predict future bouts."""

from datetime import datetime
from posixpath import join

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, desc, explode, expr, lit, row_number

from cornerwise.functions.times import is_before
from cornerwise.ml.boosting import Boosting, with_predictions
from cornerwise.ml.models import fit_winner_model
from cornerwise.operators.labels import encode_winner, filter_labelled_rows
from cornerwise.operators.matchups import (
    join_profiles_as_of,
    build_matchup_table,
    add_corner_differences,
)
from cornerwise.operators.metrics import accuracy_and_log_loss
from cornerwise.schemas import LABEL, PROFILE_FEATURES_SCHEMA
from cornerwise.sources.csv_tables import write_csv
from cornerwise.sources.folders import materialize
from cornerwise.sources.tables import write_table

CONTENDERS_PER_CLASS = 16


def fit_profile_model(bouts_df: DataFrame, boosting: Boosting) -> PipelineModel:
    """Fit a winner model using only the two corner profiles and their differences."""
    return fit_winner_model(
        bouts_df,
        ["fight_url"],
        PROFILE_FEATURES_SCHEMA,
        boosting,
        matchup_features=False,
    )


def backtest(
    bout_scrapes_df: DataFrame,
    profile_scrapes_df: DataFrame,
    cutoff: datetime,
    output_dir: str,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Fit on the bouts first seen before `cutoff` and predict the rest, using only profiles that predate each bout.

    Writes `scores` and `metrics`. The metrics compare the model's accuracy and log loss with a constant
    baseline that always predicts red's win rate from before the cutoff.
    """
    point_in_time_df = join_profiles_as_of(bout_scrapes_df, profile_scrapes_df)
    bouts_df = materialize(
        add_corner_differences(filter_labelled_rows(encode_winner(point_in_time_df)))
    )
    is_before_cutoff = is_before("first_seen", cutoff)
    model = fit_profile_model(bouts_df.filter(is_before_cutoff), boosting)
    scores_df = with_predictions(
        model, bouts_df.filter(~is_before_cutoff), "fight_url", "first_seen", LABEL
    )
    scores_df = write_table(scores_df, join(output_dir, "scores"))

    red_win_rate = bouts_df.filter(is_before_cutoff).agg(avg(LABEL)).first()[0]
    baseline = {
        "model_name": "commoner_class",
        "predicted": int(red_win_rate > 0.5),
        "red_probability": red_win_rate,
    }
    comparison_df = scores_df.withColumn("model_name", lit("forecast")).unionByName(
        scores_df.withColumns({name: lit(value) for name, value in baseline.items()})
    )
    write_csv(
        accuracy_and_log_loss(comparison_df, "model_name"), join(output_dir, "metrics")
    )
    return scores_df


def build_contender_pairings(
    bouts_df: DataFrame, profiles_df: DataFrame, per_class: int = CONTENDERS_PER_CLASS
) -> DataFrame:
    """Return all ordered pairs of each weight class's top `per_class` fighters with a profile, ranked by wins in that class."""
    wins_df = (
        bouts_df.filter("weight_class IS NOT NULL AND winner IN ('Red', 'Blue')")
        .groupBy(
            "weight_class", expr("IF(winner = 'Red', red_url, blue_url) AS fighter_url")
        )
        .agg(count("*").alias("class_wins"))
        .join(profiles_df, "fighter_url", "left_semi")
    )
    # Spark also applies the row_number limit before the shuffle, so a large weight class does not cause skew.
    rank = row_number().over(
        Window.partitionBy("weight_class").orderBy(desc("class_wins"), "fighter_url")
    )
    contenders_df = wins_df.withColumn("rank", rank).filter(col("rank") <= per_class)
    by_class_df = contenders_df.groupBy("weight_class").agg(
        expr("collect_list(struct(fighter_url, class_wins)) AS field")
    )
    pairs_df = (
        by_class_df.withColumn("red", explode("field"))
        .withColumn("blue", explode("field"))
        .filter("red <> blue")
    )
    return pairs_df.selectExpr(
        "weight_class",
        "red.fighter_url AS red_url",
        "blue.fighter_url AS blue_url",
        "red.class_wins AS red_class_wins",
        "blue.class_wins AS blue_class_wins",
    )


def predict_contender_pairings(
    bouts_df: DataFrame,
    profiles_df: DataFrame,
    per_class: int = CONTENDERS_PER_CLASS,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Fit on all current bouts and profiles, and predict red's win probability for each pair from `build_contender_pairings`."""
    profiles_df = materialize(profiles_df)
    labelled_df = filter_labelled_rows(
        encode_winner(
            bouts_df.select(
                "fight_url", "red_url", "blue_url", "winner", "weight_class"
            )
        )
    )
    history_df = materialize(build_matchup_table(labelled_df, profiles_df))
    pairings_df = materialize(
        build_contender_pairings(history_df, profiles_df, per_class)
    )
    scores_df = with_predictions(
        fit_profile_model(history_df, boosting),
        build_matchup_table(pairings_df, profiles_df),
        *pairings_df.columns
    )
    return scores_df.drop("predicted")
