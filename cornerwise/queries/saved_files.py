"""Queries over files saved by earlier runs, and write/read round trips of our own export formats.

Runs are loaded from the `stage_files` table, or from directories of files in `data_dir`.
"""

from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from cornerwise.operators import saved_runs
from cornerwise.operators.latest import get_latest_bout_values, latest_bouts
from cornerwise.operators.matchups import pack_matchups
from cornerwise.operators.pages import lookup_page_status
from cornerwise.plans import csv_features, recover
from cornerwise.plans.prepare import read_matchups_csv
from cornerwise.queries import AGES_AS_OF, resolve_output_folder
from cornerwise.schemas import (
    BOUT_SCHEMA,
    BOUT_URLS_SCHEMA,
    MATCHUP_SCHEMA,
    LEGACY_ATTEMPTS_SCHEMA,
    LEGACY_DIFFERENCE_SCHEMA,
    SCRAPE_ORDER,
)
from cornerwise.sources import saved_csv, url_lists
from cornerwise.sources.csv_tables import write_csv
from cornerwise.sources.folders import materialize
from cornerwise.sources.json_records import read_json, write_json
from cornerwise.sources.run_files import BOUT_FILE, PROFILE_FILE, load_run_files
from cornerwise.sources.tables import read_input_table, write_table


def read_url_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of every saved URL list, with its position in the file."""
    return url_lists.saved_url_lines(load_run_files(spark, data_dir))


def saved_url_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each saved URL's status in `page_fetches`: fetched, only failed attempts, or never fetched."""
    return lookup_page_status(
        read_url_lists(spark, data_dir).filter("url <> ''"),
        read_input_table(spark, data_dir, "page_fetches"),
    )


def read_saved_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the saved profiles as typed rows with their corners. Writes invalid files to `quarantine`."""
    files_df = load_run_files(spark, data_dir)
    write_table(
        saved_runs.find_invalid_files(files_df, PROFILE_FILE),
        join(resolve_output_folder(spark, output), "quarantine"),
    )
    return saved_runs.saved_profiles(files_df)


def migrate_saved_bouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the saved bouts to the current column names. Writes invalid files to `quarantine`."""
    files_df = load_run_files(spark, data_dir)
    write_table(
        saved_runs.find_invalid_files(files_df, BOUT_FILE),
        join(resolve_output_folder(spark, output), "quarantine"),
    )
    return saved_runs.saved_bouts(files_df)


def audit_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each run which stages are readable, whether their row counts match, and where to resume."""
    audit_df = saved_runs.audit_runs(load_run_files(spark, data_dir))
    return audit_df.withColumns(
        {stage: audit_df[stage].cast("int") for stage in saved_runs.STAGE_FILES}
    )


def key_saved_bouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the bouts of all aligned runs to their URLs by position and merge them into one keyed table."""
    return recover.key_saved_bouts(
        load_run_files(spark, data_dir), resolve_output_folder(spark, output)
    )


def consolidate_saved_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all aligned runs into one new four-file run, `runs/merged`, and return its matchups."""
    matchups_df = recover.consolidate_saved_runs(
        load_run_files(spark, data_dir), resolve_output_folder(spark, output)
    )
    return pack_matchups(matchups_df, "bout_pos", *BOUT_URLS_SCHEMA)


def build_from_saved_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AGES_AS_OF,
) -> DataFrame:
    """Build matchups from `page_fetches` for the runs that saved only URL lists."""
    fetches_df = read_input_table(spark, data_dir, "page_fetches")
    matchups_df = recover.build_from_saved_lists(
        load_run_files(spark, data_dir),
        fetches_df,
        resolve_output_folder(spark, output),
        as_of,
    )
    return pack_matchups(matchups_df, "run_id", "bout_pos", *BOUT_URLS_SCHEMA)


def finish_half_saved_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill each listed bout from `page_fetches` for the runs that saved profiles but no bouts."""
    fetches_df = read_input_table(spark, data_dir, "page_fetches")
    backfilled_df = recover.finish_half_saved_runs(
        load_run_files(spark, data_dir),
        fetches_df,
        resolve_output_folder(spark, output),
    )
    return pack_matchups(backfilled_df, *recover.FINISHED_BOUT_COLUMNS)


def resume_from_saved_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build matchups for the runs that saved their bouts with exactly two profiles per bout."""
    matchups_df = recover.resume_from_saved_records(
        load_run_files(spark, data_dir), resolve_output_folder(spark, output)
    )
    return pack_matchups(
        matchups_df,
        "run_id",
        "bout_pos",
        trailing=LEGACY_ATTEMPTS_SCHEMA | LEGACY_DIFFERENCE_SCHEMA,
    )


def realign_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build matchups by joining on fighter name for the runs where a skipped record broke the positional join."""
    matchups_df = recover.realign_saved_runs(load_run_files(spark, data_dir))
    return pack_matchups(
        matchups_df,
        "run_id",
        "bout_pos",
        trailing=LEGACY_ATTEMPTS_SCHEMA | LEGACY_DIFFERENCE_SCHEMA,
    )


def read_matchup_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the saved matchup CSV files as typed rows. Writes rejected records to `quarantine`."""
    parsed_df = materialize(saved_csv.saved_matchups(load_run_files(spark, data_dir)))
    rejected_df = parsed_df.filter("fault IS NOT NULL").select(
        "run_id", "pos", "fault", "record"
    )
    write_table(rejected_df, join(resolve_output_folder(spark, output), "quarantine"))
    return pack_matchups(parsed_df.filter("fault IS NULL"), "run_id", "pos")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type each column of each saved CSV file would get without an explicit schema."""
    return saved_csv.inferred_types(load_run_files(spark, data_dir))


def features_from_saved_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build labelled features from each saved CSV file, regardless of schema. Writes them with the fitted parameters."""
    return csv_features.build_features_from_csv(
        load_run_files(spark, data_dir), resolve_output_folder(spark, output)
    )


def write_url_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the red and then the blue URL of each bout in `bout_scrapes` to `fighter_urls`, and read it back."""
    path = join(resolve_output_folder(spark, output), "fighter_urls")
    bouts_df = get_latest_bout_values(
        read_input_table(spark, data_dir, "bout_scrapes"), "red_url", "blue_url"
    )
    corners_df = bouts_df.selectExpr(
        *SCRAPE_ORDER, "posexplode(array(red_url, blue_url)) AS (corner, url)"
    )
    url_lists.write_url_list(corners_df, [*SCRAPE_ORDER, "corner"], path)
    return url_lists.read_url_list(spark, path)


def export_matchup_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the `matchups` table to `matchups_csv` and read it back."""
    path = join(resolve_output_folder(spark, output), "matchups_csv")
    write_csv(
        read_input_table(spark, data_dir, "matchups").selectExpr(
            "row_id", "fight_url", *MATCHUP_SCHEMA
        ),
        path,
    )
    return pack_matchups(read_matchups_csv(spark, path), "row_id", "fight_url")


def export_bout_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the latest scrape of each bout to `bouts_json` and read it back."""
    path = join(resolve_output_folder(spark, output), "bouts_json")
    schema = BOUT_URLS_SCHEMA | BOUT_SCHEMA
    write_json(
        latest_bouts(read_input_table(spark, data_dir, "bout_scrapes")).selectExpr(
            *schema
        ),
        path,
    )
    return read_json(spark, path, schema)
