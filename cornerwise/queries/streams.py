"""Streaming queries that process all available input and return the stored result.

When rerun with the same `output`, each query resumes from its checkpoint and reads only new files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cornerwise.functions.times import is_before
from cornerwise.ml.boosting import Boosting
from cornerwise.ml.models import load_model
from cornerwise.operators.matchups import pack_matchups
from cornerwise.queries import CUTOFF, split_at_cutoff, resolve_output_folder
from cornerwise.queries.models import fit_and_reload_winner_model
from cornerwise.schemas import BOUT_SCHEMA, BOUT_URLS_SCHEMA
from cornerwise.sources.folders import Folder
from cornerwise.sources.tables import read_input_stream, read_input_table
from cornerwise.streaming import appearances, crawl, monitoring, scrapes


def stream_page_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest page for each URL from the stream of fetches."""
    stream = crawl.start_page_store(
        read_input_stream(spark, data_dir, "page_fetches"),
        resolve_output_folder(spark, output),
    )
    return stream.final().drop("html")


def stream_bout_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest valid record for each bout. A later malformed page does not overwrite it."""
    stream = crawl.start_bout_records(
        read_input_stream(spark, data_dir, "page_fetches"),
        resolve_output_folder(spark, output),
    )
    return stream.final().selectExpr(
        "fight_url", "fetch_id", "red_url", "blue_url", *BOUT_SCHEMA
    )


def stream_appearance_fetches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track whether, and how soon, the fighters' pages were fetched after each bout page."""
    fetches = read_input_stream(spark, data_dir, "page_fetches")
    return appearances.start_appearance_fetches(
        fetches, resolve_output_folder(spark, output)
    ).final()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count usable and failed fetches per day and page type."""
    return crawl.start_fetch_health(
        read_input_stream(spark, data_dir, "page_fetches"),
        resolve_output_folder(spark, output),
    ).final()


def stream_matchups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the matchup table from the bout and profile streams."""
    bouts, profiles = (
        read_input_stream(spark, data_dir, name)
        for name in ("bout_scrapes", "profile_scrapes")
    )
    return pack_matchups(
        scrapes.matchups(bouts, profiles, resolve_output_folder(spark, output)).final(),
        *BOUT_URLS_SCHEMA,
    )


def stream_fighter_tallies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each fighter's win and loss counts, retracting results that later change."""
    return scrapes.start_fighter_tallies(
        read_input_stream(spark, data_dir, "bout_scrapes"),
        resolve_output_folder(spark, output),
    ).final()


def stream_feature_moments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the monthly mean, standard deviation and missing-value count of each numeric feature."""
    return monitoring.start_feature_moments(
        read_input_stream(spark, data_dir, "matchups"),
        resolve_output_folder(spark, output),
    ).final()


def stream_model_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each model's accuracy over four-week sliding windows."""
    scores = read_input_stream(spark, data_dir, "holdout_scores")
    return monitoring.start_model_accuracy(
        scores, resolve_output_folder(spark, output)
    ).final()


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    boosting: Boosting = Boosting(),
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Score incoming matchups with the saved `model`, first fitting it on pre-cutoff matchups if none exists."""
    folder = Folder(spark, resolve_output_folder(spark, output))
    if model_path := folder.child("model").current():
        model = load_model(spark, model_path)
    else:
        training_matchups, _ = split_at_cutoff(
            read_input_table(spark, data_dir, "matchups"), cutoff
        )
        model = fit_and_reload_winner_model(training_matchups, folder.path, boosting)
    scores = monitoring.start_scoring(
        read_input_stream(spark, data_dir, "matchups"), model, folder.path
    ).final()
    return scores.select(
        "row_id",
        (~is_before("scraped_at", cutoff)).alias("is_new"),
        "predicted",
        "red_probability",
    )
