"""Parse, audit and join saved runs, whose records have no join keys and are related only by position."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
    when,
)

from cornerwise.functions.text import lines, null_if_empty
from cornerwise.operators.latest import latest
from cornerwise.operators.links import expand_events_to_bouts, corner_for_position
from cornerwise.operators.matchups import (
    corner_select_exprs,
    order_matchup_columns,
    add_corner_differences,
)
from cornerwise.operators.skew import salted_join
from cornerwise.operators.timelines import prior_count, add_prior_aggregates
from cornerwise.schemas import (
    BOUT_SCHEMA,
    CORNERS,
    LEGACY_ATTEMPTS_SCHEMA,
    LEGACY_TOTALS_SCHEMA,
    PROFILE_SCHEMA,
)
from cornerwise.sources.folders import materialize
from cornerwise.sources.json_records import cast_variant, parse_json_records
from cornerwise.sources.run_files import (
    BOUT_FILE,
    BOUT_URLS_FILE,
    EVENT_URLS_FILE,
    FIGHTER_URLS_FILE,
    PROFILE_FILE,
    first_pos,
    explode_and_repartition,
)
from cornerwise.sources.url_lists import saved_url_lines

SAVED_BOUT_SCHEMA = BOUT_SCHEMA | LEGACY_ATTEMPTS_SCHEMA

# Maps each total's current column name to its name in legacy records.
LEGACY_COLUMN_NAMES = {
    f"{corner}_fight_{total}": f"{corner}_{total}"
    for corner in CORNERS
    for total in LEGACY_TOTALS_SCHEMA
}

# Maps each stage of a run to its output file, in execution order.
STAGE_FILES = {
    "fight_urls": BOUT_URLS_FILE,
    "fighter_urls": FIGHTER_URLS_FILE,
    "profiles": PROFILE_FILE,
    "bouts": BOUT_FILE,
}


def _filter_by_file_name(files: DataFrame, *file_names: str) -> DataFrame:
    return files.filter(col("file_name").isin(*file_names))


def saved_profiles(files: DataFrame) -> DataFrame:
    """Parse typed profiles from all valid files, deriving each one's bout and corner from its position."""
    records = explode_and_repartition(
        parse_json_records(_filter_by_file_name(files, PROFILE_FILE), PROFILE_SCHEMA)
    )
    cast_exprs = [
        f"{cast_variant(f'record.{name}', data_type)} AS {name}"
        for name, data_type in PROFILE_SCHEMA.items()
    ]
    with_corner = records.withColumn("corner", corner_for_position(col("pos")))
    return with_corner.selectExpr(
        "run_id", "pos", "shiftright(pos, 1) AS bout_pos", "corner", *cast_exprs
    )


def saved_bouts(files: DataFrame) -> DataFrame:
    """Parse typed bouts from all valid files, using the current column names.

    If a record has a total under both names, the legacy field takes precedence, even if it is null.
    """

    def resolve_field_sql(name: str) -> str:
        return (
            f"coalesce(record.{LEGACY_COLUMN_NAMES[name]}, record.{name})"
            if name in LEGACY_COLUMN_NAMES
            else f"record.{name}"
        )

    records = explode_and_repartition(
        parse_json_records(
            _filter_by_file_name(files, BOUT_FILE),
            [*SAVED_BOUT_SCHEMA, *LEGACY_COLUMN_NAMES.values()],
        )
    )
    renamed = records.selectExpr(
        "run_id",
        "pos",
        *(f"{resolve_field_sql(name)} AS {name}" for name in SAVED_BOUT_SCHEMA),
    )
    cast_exprs = [
        f"{cast_variant(name, data_type)} AS {name}"
        for name, data_type in SAVED_BOUT_SCHEMA.items()
    ]
    return renamed.selectExpr("run_id", "pos", *cast_exprs)


def record_counts(files: DataFrame) -> DataFrame:
    """Return `run_id, file_name, saved_at, entries` for each JSON file row; `entries` is null for an invalid file."""
    parsed = parse_json_records(
        _filter_by_file_name(files, PROFILE_FILE, BOUT_FILE), ["name"]
    )
    return parsed.selectExpr(
        "run_id", "file_name", "saved_at", "array_size(records) AS entries"
    )


def find_invalid_files(files: DataFrame, file_name: str) -> DataFrame:
    """Return the files named `file_name` that are not a JSON array of objects, with their content and a `reason`."""
    matching_files = _filter_by_file_name(files, file_name).withColumn(
        "text", col("content")
    )
    invalid = parse_json_records(matching_files, ["name"]).filter("records IS NULL")
    return invalid.selectExpr(
        "run_id", "file_name", "'no JSON array of objects' AS reason", "text AS content"
    )


def audit_runs(files: DataFrame) -> DataFrame:
    """Report each run's entry count per readable stage, the stage to resume from, and whether the counts align."""
    is_url_list = col("file_name").isin(BOUT_URLS_FILE, FIGHTER_URLS_FILE)
    other_counts = files.filter(~col("file_name").isin(PROFILE_FILE, BOUT_FILE)).select(
        "run_id",
        "file_name",
        when(is_url_list, size(lines(col("content")))).alias("entries"),
    )
    json_counts = record_counts(files).selectExpr(
        "run_id", "file_name", "entries", "entries IS NULL AS corrupt"
    )
    stage_count_exprs = [
        expr(f"sum(entries) FILTER (WHERE file_name = '{name}') AS {stage}")
        for stage, name in STAGE_FILES.items()
    ]
    runs = (
        json_counts.unionByName(other_counts, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(*stage_count_exprs, expr("int(count_if(corrupt)) AS corrupt_files"))
    )
    missing_stage_cases = " ".join(
        f"WHEN {stage} IS NULL THEN '{stage}'" for stage in STAGE_FILES
    )
    aligned_sql = (
        "bouts = fight_urls AND profiles = 2L * bouts AND fighter_urls = 2L * bouts"
    )
    with_next_stage = runs.selectExpr(
        "*", f"CASE {missing_stage_cases} ELSE 'combine' END AS next_stage"
    )
    return with_next_stage.selectExpr(
        "*", f"IF(next_stage = 'combine', {aligned_sql}, NULL) AS aligned"
    )


def pairing_faults(files: DataFrame) -> DataFrame:
    """Return `run_id, fault` and record counts for each run with records; a null `fault` means two profiles per bout."""
    runs = (
        record_counts(files)
        .groupBy("run_id")
        .agg(
            expr(
                f"sum(entries) FILTER (WHERE file_name = '{PROFILE_FILE}') AS profiles"
            ),
            expr(f"sum(entries) FILTER (WHERE file_name = '{BOUT_FILE}') AS bouts"),
            expr("bool_or(entries IS NULL) AS corrupt"),
        )
    )
    fault_sql = """
        CASE WHEN corrupt THEN 'corrupt_file'
             WHEN profiles IS NULL OR bouts IS NULL THEN 'missing_file'
             WHEN profiles <> 2L * bouts THEN 'misaligned' END AS fault"""
    return runs.selectExpr("run_id", fault_sql, "bouts", "profiles")


def join_profiles_by_position(bouts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join bouts to `saved_profiles` by position, returning matchups keyed by `run_id, bout_pos`."""
    matchups = bouts.withColumnRenamed("pos", "bout_pos")
    for corner in CORNERS:
        corner_profiles = profiles.filter(f"corner = '{corner}'").selectExpr(
            "run_id", "bout_pos", *corner_select_exprs(corner)
        )
        matchups = matchups.join(corner_profiles, ["run_id", "bout_pos"], "left")
    return add_corner_differences(order_matchup_columns(matchups))


def join_profiles_by_name(bouts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build matchups like `join_profiles_by_position`, but join each corner on run and fighter name.

    A corner's profile columns are null if the run has no profile for that name, or has conflicting ones.
    """
    profile_struct = f"struct({', '.join(PROFILE_SCHEMA)})"
    profiles_by_name = profiles.groupBy(
        expr("concat(run_id, ':', name) AS fighter")
    ).agg(
        expr(f"min({profile_struct}) AS profile"),
        expr(f"min({profile_struct}) <=> max({profile_struct}) AS unambiguous"),
    )
    profiles_by_name = materialize(profiles_by_name.filter("unambiguous"))
    matchups = bouts.withColumnRenamed("pos", "bout_pos")
    for corner in CORNERS:
        corner_profiles = profiles_by_name.selectExpr(
            "fighter", *corner_select_exprs(corner, qualifier="profile.")
        )
        with_join_key = matchups.withColumn(
            "fighter", expr(f"concat(run_id, ':', {corner}_fighter_name)")
        )
        matchups = salted_join(with_join_key, corner_profiles, "fighter").drop(
            "fighter"
        )
    return add_corner_differences(order_matchup_columns(matchups))


def align_url_lists(files: DataFrame) -> DataFrame:
    """Align each run's two URL lists by position into `run_id, pos, fight_url, red_url, blue_url`; blanks become null."""
    entries = saved_url_lines(files, BOUT_URLS_FILE, FIGHTER_URLS_FILE).withColumn(
        "url", null_if_empty(col("url"))
    )
    is_bout = f"file_name = '{BOUT_URLS_FILE}'"
    urls = entries.groupBy(
        "run_id", expr(f"IF({is_bout}, pos, shiftright(pos, 1)) AS bout_pos")
    ).agg(
        expr(f"max(url) FILTER (WHERE {is_bout}) AS fight_url"),
        expr(f"max(url) FILTER (WHERE NOT {is_bout} AND pos % 2 = 0) AS red_url"),
        expr(f"max(url) FILTER (WHERE NOT {is_bout} AND pos % 2 = 1) AS blue_url"),
    )
    return urls.withColumnRenamed("bout_pos", "pos")


def merge_bouts_by_url(files: DataFrame) -> DataFrame:
    """Deduplicate the bouts of aligned runs by `fight_url`, matching records to their URLs by position.

    Keeps the entire record from the most recently saved file. `copies` is the count before deduplication.
    """
    save_times = (
        _filter_by_file_name(files, BOUT_FILE)
        .filter(first_pos(files) == 0)
        .select("run_id", "saved_at")
    )
    timestamped_urls = salted_join(
        align_url_lists(files).filter("fight_url IS NOT NULL"), save_times, "run_id"
    )
    records = timestamped_urls.join(saved_bouts(files), ["run_id", "pos"])
    latest_records = latest(
        records, ["fight_url"], ["saved_at", "run_id", "pos"], copies=count("*")
    )
    return latest_records.selectExpr(
        "fight_url",
        "red_url",
        "blue_url",
        "run_id",
        "pos",
        "copies",
        *SAVED_BOUT_SCHEMA,
    )


def migrate_takedown_attempts(bouts: DataFrame) -> DataFrame:
    """Backfill each corner's null takedown attempts from the legacy column, then drop that column."""
    current_names = (f"{corner}_fight_takedowns_attempted" for corner in CORNERS)
    backfill_exprs = {
        name: coalesce(name, legacy_name)
        for name, legacy_name in zip(current_names, LEGACY_ATTEMPTS_SCHEMA)
    }
    return bouts.withColumns(backfill_exprs).drop(*LEGACY_ATTEMPTS_SCHEMA)


def filter_runs_by_files(
    files: DataFrame, having: Iterable[str], lacking: Iterable[str]
) -> DataFrame:
    """Return the files of runs that saved every file in `having` and none in `lacking`."""
    names_by_run = files.groupBy("run_id").agg(collect_set("file_name").alias("names"))
    has_all = size(array_except(lit(list(having)), "names")) == 0
    return files.join(
        names_by_run.filter(has_all & ~arrays_overlap("names", lit(list(lacking)))),
        "run_id",
        "left_semi",
    )


def select_seed_lists(files: DataFrame) -> DataFrame:
    """Return the seed URLs of each run without saved records: its bout list if present, otherwise its event list."""
    runs = files.groupBy("run_id").agg(
        expr(f"bool_or(file_name IN ('{PROFILE_FILE}', '{BOUT_FILE}')) AS has_records"),
        expr(
            f"IF(bool_or(file_name = '{BOUT_URLS_FILE}'), '{BOUT_URLS_FILE}', '{EVENT_URLS_FILE}') AS file_name"
        ),
    )
    url_lists = _filter_by_file_name(files, BOUT_URLS_FILE, EVENT_URLS_FILE)
    return saved_url_lines(
        url_lists.join(
            runs.filter("NOT has_records"), ["run_id", "file_name"], "left_semi"
        )
    )


def build_bout_list_from_events(event_lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Expand each run's event list, in order, into a bout list with columns `run_id, pos, url`."""
    bouts = expand_events_to_bouts(event_lines.select("run_id", "pos", "url"), pages)
    numbered = add_prior_aggregates(
        bouts, ["run_id"], ["event_pos", "bout_pos"], {"pos": prior_count()}
    )
    return numbered.selectExpr("run_id", "int(pos) AS pos", "fight_url AS url")
