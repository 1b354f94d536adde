"""Jobs that resume or recover earlier runs from their saved files. Runs are processed independently."""

from datetime import date
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cornerwise.operators import records, saved_runs
from cornerwise.operators.matchups import explode_fighter_urls, build_matchup_table
from cornerwise.operators.page_store import PageStore
from cornerwise.operators.pages import page_kind
from cornerwise.operators.rejects import by_stage, rejected_pages
from cornerwise.operators.skew import detect_hot_keys, salted_join
from cornerwise.plans.stages import StageCache
from cornerwise.schemas import (
    BOUT_SCHEMA,
    BOUT_URLS_SCHEMA,
    MATCHUP_SCHEMA,
    PROFILE_SCHEMA,
)
from cornerwise.session import run_in_parallel
from cornerwise.sources.csv_tables import write_csv
from cornerwise.sources.folders import AtomicExport, materialize, scratch_scope
from cornerwise.sources.json_records import write_json_array
from cornerwise.sources.run_files import (
    BOUT_FILE,
    BOUT_URLS_FILE,
    FIGHTER_URLS_FILE,
    PROFILE_FILE,
    read_run_folder,
)
from cornerwise.sources.tables import write_table
from cornerwise.sources.url_lists import saved_url_lines, write_url_file

# Columns that `finish_half_saved_runs` returns for each line, in addition to the matchup columns.
FINISHED_BOUT_COLUMNS = (
    "run_id",
    "bout_pos",
    "fight_url",
    "outcome",
    "red_url",
    "blue_url",
)


def build_from_saved_lists(
    files_df: DataFrame,
    fetches_df: DataFrame,
    output_dir: str,
    as_of: date | None = None,
    store: PageStore | None = None,
) -> DataFrame:
    """Build matchups keyed by `run_id, bout_pos` for the runs that saved URL lists but no records.

    A list usually covers a small part of the site, so only the pages reachable from it are parsed. Writes
    `bout_lists` (those that had to be derived from event lists), `rejects` (entries with no usable page)
    and `matchups`. Pass `store` if the pages in `fetches_df` are already stored.
    """
    stage = (
        when(col("file_name") == BOUT_URLS_FILE, "bout")
        .otherwise("event")
        .alias("stage")
    )
    seed_urls_df = materialize(
        saved_runs.select_seed_lists(files_df).select("run_id", stage, "pos", "url")
    )
    event_urls_df = seed_urls_df.filter("stage = 'event'")
    store = store or PageStore.of(fetches_df)
    event_pages_df = materialize(
        store.parsed("event", only=event_urls_df.select("url"))
    )
    derived_urls_df = write_table(
        saved_runs.build_bout_list_from_events(event_urls_df, event_pages_df),
        join(output_dir, "bout_lists"),
    )

    entries_df = seed_urls_df.unionByName(
        derived_urls_df.withColumn("stage", lit("bout"))
    )
    hot_keys = detect_hot_keys(entries_df.select("url"))
    bout_urls_df = entries_df.filter("stage = 'bout'").selectExpr(
        "run_id", "pos AS bout_pos", "url AS fight_url"
    )
    bout_pages_df = store.parsed("bout", only=bout_urls_df.select("fight_url"))
    parsed_bouts_df = materialize(
        records.parse_bout_records(records.extract_bout_fields(bout_pages_df))
    )
    bouts_df = records.filter_valid_records(parsed_bouts_df)

    def write_matchups() -> DataFrame:
        fighter_pages_df = store.parsed("fighter", only=explode_fighter_urls(bouts_df))
        profiles_df = materialize(
            records.parse_valid_profiles(fighter_pages_df, as_of or date.today())
        )
        matchups_df = salted_join(
            bout_urls_df,
            build_matchup_table(bouts_df, profiles_df),
            "fight_url",
            "inner",
            hot_keys,
        )
        return write_table(
            matchups_df.selectExpr(
                "run_id", "bout_pos", *BOUT_URLS_SCHEMA, *MATCHUP_SCHEMA
            ),
            join(output_dir, "matchups"),
        )

    def write_rejects() -> DataFrame:
        valid_urls_df = by_stage(
            event=event_pages_df.select("url"), bout=bouts_df.select("fight_url")
        )
        rejected_pages_df = rejected_pages(
            entries_df.select("stage", "url"),
            valid_urls_df,
            records.filter_malformed_records(parsed_bouts_df, "fight_url"),
            fetches_df,
        )
        reason = when(page_kind() == col("stage"), col("reason")).otherwise(
            "wrong_kind"
        )
        rejected_pages_df = rejected_pages_df.withColumn(
            "reason", reason
        ).withColumnRenamed("stage", "needed_as")
        rejects_df = (
            salted_join(entries_df, rejected_pages_df, "url", "inner", hot_keys)
            .filter("stage = needed_as")
            .drop("needed_as")
        )
        return write_table(rejects_df, join(output_dir, "rejects"))

    return run_in_parallel(files_df.sparkSession, [write_matchups, write_rejects])[0]


def finish_half_saved_runs(
    files_df: DataFrame,
    fetches_df: DataFrame,
    output_dir: str,
    store: PageStore | None = None,
) -> DataFrame:
    """Complete the runs that stopped after saving their profiles, returning one row per line of their bout lists.

    Saved profiles are joined to the lines by position, even if stale, and no fighter pages are read. Bouts are
    parsed from the stored pages and cached as the `bouts` stage, so later calls parse only newly fetched
    pages. A line's `outcome` is either `ok` or the reason its page was rejected. Also writes:

    - `matchups`, the lines with outcome `ok`, and `rejects`, the remaining lines;
    - `quarantine`, the invalid profile files, whose runs are excluded;
    - `uneven_runs`, the runs without exactly two profiles per line.
    """
    spark = files_df.sparkSession
    files_df = saved_runs.filter_runs_by_files(
        files_df, having=[BOUT_URLS_FILE, PROFILE_FILE], lacking=[BOUT_FILE]
    )
    files_df = materialize(
        files_df.filter(col("file_name").isin(BOUT_URLS_FILE, PROFILE_FILE))
    )
    runs_df = materialize(
        saved_runs.audit_runs(files_df).filter("profiles IS NOT NULL")
    )
    url_lines_df = saved_url_lines(
        files_df.join(runs_df, "run_id", "left_semi"), BOUT_URLS_FILE
    )
    bout_lines_df = materialize(
        url_lines_df.selectExpr("run_id", "pos", "url AS fight_url").repartition(
            "run_id", "pos"
        )
    )
    urls_df, store = bout_lines_df.select("fight_url"), store or PageStore.of(
        fetches_df
    )
    bouts_df = StageCache(spark, output_dir, update=True).keyed_table(
        "bouts",
        lambda: store.listed("bout", only=urls_df).toDF("fight_url", "fetch_id"),
        lambda pending_df: records.parse_valid_bouts(
            store.parsed("bout", only=urls_df if pending_df is None else pending_df)
        ),
    )
    rejected_pages_df = rejected_pages(
        by_stage(bout=urls_df),
        by_stage(bout=bouts_df.select("fight_url")),
        store.pages,
        fetches_df,
    )
    outcomes_df = bouts_df.withColumn("outcome", lit("ok")).unionByName(
        rejected_pages_df.selectExpr("url AS fight_url", "reason AS outcome"),
        allowMissingColumns=True,
    )
    line_outcomes_df = salted_join(bout_lines_df, outcomes_df, "fight_url", "inner")
    result_df = materialize(
        saved_runs.join_profiles_by_position(
            line_outcomes_df, saved_runs.saved_profiles(files_df)
        )
    )
    keys = ("run_id", "bout_pos")
    outputs = {
        "matchups": result_df.filter("outcome = 'ok'").selectExpr(
            *keys, *BOUT_URLS_SCHEMA, *MATCHUP_SCHEMA
        ),
        "rejects": result_df.filter("outcome <> 'ok'").selectExpr(
            *keys, "fight_url", "outcome AS reason"
        ),
        "quarantine": saved_runs.find_invalid_files(files_df, PROFILE_FILE),
        "uneven_runs": runs_df.filter("profiles <> 2L * fight_urls").select(
            "run_id", "fight_urls", "profiles"
        ),
    }
    run_in_parallel(
        spark,
        [
            partial(write_table, df, join(output_dir, name))
            for name, df in outputs.items()
        ],
    )
    return result_df


def resume_from_saved_records(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Build matchups keyed by `run_id, bout_pos` by joining saved bouts and profiles by position.

    One skipped record would shift every later pairing, so only runs with exactly two profiles per
    bout are used. Writes `matchups_csv`, and writes the other runs to `quarantine` with their `fault`.
    """
    runs_df = materialize(saved_runs.pairing_faults(files_df))
    valid_files_df = files_df.join(
        runs_df.filter("fault IS NULL"), "run_id", "left_semi"
    )
    bouts_df, profiles_df, _ = run_in_parallel(
        files_df.sparkSession,
        [
            lambda: materialize(saved_runs.saved_bouts(valid_files_df)),
            lambda: materialize(saved_runs.saved_profiles(valid_files_df)),
            lambda: write_table(
                runs_df.filter("fault IS NOT NULL"), join(output_dir, "quarantine")
            ),
        ],
    )
    matchups_df = saved_runs.join_profiles_by_position(bouts_df, profiles_df)
    write_csv(matchups_df, join(output_dir, "matchups_csv"))
    return matchups_df


def realign_saved_runs(files_df: DataFrame) -> DataFrame:
    """Recover the runs that `resume_from_saved_records` quarantines as misaligned, joining profiles by name."""
    runs_df = materialize(
        saved_runs.pairing_faults(files_df).filter("fault = 'misaligned'")
    )
    misaligned_files_df = files_df.join(runs_df, "run_id", "left_semi")
    bouts_df = materialize(saved_runs.saved_bouts(misaligned_files_df))
    return saved_runs.join_profiles_by_name(
        bouts_df, saved_runs.saved_profiles(misaligned_files_df)
    )


def _filter_aligned_runs(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Return the files of runs whose four stages have consistent counts. Write the other runs' audit to `runs_left_out`."""
    audit_df = materialize(saved_runs.audit_runs(files_df))
    write_table(
        audit_df.filter("aligned IS NOT TRUE"), join(output_dir, "runs_left_out")
    )
    return files_df.join(audit_df.filter("aligned"), "run_id", "left_semi")


def key_saved_bouts(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Merge the bouts of all aligned runs into the `bouts` table, keyed by URL, and write `runs_left_out`."""
    return write_table(
        saved_runs.merge_bouts_by_url(_filter_aligned_runs(files_df, output_dir)),
        join(output_dir, "bouts"),
    )


def consolidate_saved_runs(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Merge all aligned runs into a single run, `runs/merged`, and call `finish_saved_run` on it.

    Bouts are deduplicated as in `key_saved_bouts`, and each keeps the two profiles from its source run. The
    merged run has the four standard files, sorted by bout URL and using the current field names, so any tool
    that reads a run can resume from it. Also writes `runs_left_out`.
    """
    spark = files_df.sparkSession
    with scratch_scope():
        aligned_files_df = _filter_aligned_runs(files_df, output_dir)
        bouts_df = materialize(
            saved_runs.migrate_takedown_attempts(
                saved_runs.merge_bouts_by_url(aligned_files_df)
            )
        )
        source_keys_df = bouts_df.selectExpr("fight_url", "run_id", "pos AS bout_pos")
        profiles_df = materialize(
            saved_runs.saved_profiles(aligned_files_df).join(
                source_keys_df, ["run_id", "bout_pos"]
            )
        )
        fighter_urls_df = bouts_df.selectExpr(
            "fight_url", "posexplode(array(red_url, blue_url)) AS (pos, url)"
        )
        bout_sort_keys = ["fight_url"]
        corner_sort_keys = ["fight_url", "pos"]
        writers = {
            BOUT_URLS_FILE: partial(
                write_url_file, bouts_df, bout_sort_keys, column="fight_url"
            ),
            FIGHTER_URLS_FILE: partial(
                write_url_file, fighter_urls_df, corner_sort_keys
            ),
            BOUT_FILE: partial(
                write_json_array,
                bouts_df.select(*bout_sort_keys, *BOUT_SCHEMA),
                bout_sort_keys,
            ),
            PROFILE_FILE: partial(
                write_json_array,
                profiles_df.select(*corner_sort_keys, *PROFILE_SCHEMA),
                corner_sort_keys,
            ),
        }

        def write_files(run_dir: str) -> None:
            run_in_parallel(
                spark,
                [
                    partial(write, join(run_dir, name))
                    for name, write in writers.items()
                ],
            )

        merged_dir = AtomicExport(spark, join(output_dir, "runs"), "merged").publish(
            write_files
        )
    return finish_saved_run(spark, merged_dir, output_dir)


def finish_saved_run(spark: SparkSession, run_dir: str, output_dir: str) -> DataFrame:
    """Return `bout_pos`, the URLs and the 94 matchup columns from the four files in `run_dir`, which may be of any size.

    Records are linked only by position, so a `ValueError` is raised unless all four files are readable
    and each bout has one URL, two fighter URLs and two profiles. Writes `matchups` and `matchups_csv`.
    """
    with scratch_scope():
        files_df = read_run_folder(spark, run_dir)
        (audit,) = saved_runs.audit_runs(files_df).collect()
        if not audit.aligned:
            stage_counts = ", ".join(
                f"{stage}: {audit[stage]}" for stage in saved_runs.STAGE_FILES
            )
            raise ValueError(
                f"{run_dir} has not exactly two fighters and two profiles for each bout ({stage_counts})"
            )
        bouts_df = saved_runs.align_url_lists(files_df).join(
            saved_runs.saved_bouts(files_df), ["run_id", "pos"]
        )
        joined_df = saved_runs.join_profiles_by_position(
            bouts_df, saved_runs.saved_profiles(files_df)
        )
        output_df = joined_df.selectExpr(
            "bigint(bout_pos) AS bout_pos", *BOUT_URLS_SCHEMA, *MATCHUP_SCHEMA
        )
        matchups_df = write_table(output_df, join(output_dir, "matchups"))
    write_csv(matchups_df, join(output_dir, "matchups_csv"))
    return matchups_df
