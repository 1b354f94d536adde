"""The command line: one subcommand per job."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from cornerwise.ml.boosting import Boosting, with_predictions
from cornerwise.ml.models import load_model
from cornerwise.operators.labels import ensure_key_columns
from cornerwise.operators.page_store import PageStore
from cornerwise.plans import recover
from cornerwise.plans.build import LINK_KEYS, MatchupBuild
from cornerwise.plans.crawl import CrawlStore
from cornerwise.plans.end_to_end import run_pipeline_from_csv, run_pipeline_from_pages
from cornerwise.plans.prepare import prepare_training, read_matchups_csv
from cornerwise.plans.train import (
    REPORTS,
    explain_predictions,
    read_training_csv,
    train_and_evaluate,
)
from cornerwise.schemas import IDENTIFIERS_SCHEMA, MATCHUP_SCHEMA, is_in_bout
from cornerwise.session import start_session
from cornerwise.sources.csv_tables import (
    read_csv_header,
    read_csv,
    write_csv,
    write_csv_file,
)
from cornerwise.sources.folders import materialize_result
from cornerwise.sources.run_files import read_run_folders, list_run_folders
from cornerwise.sources.tables import read_table
from cornerwise.sources.url_lists import read_url_list

Job = Callable[[SparkSession, argparse.Namespace], None]


def deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take a Parquet table of new fetches into the page store in the output, or start one there."""
    print(
        f"{CrawlStore(spark, options.output).deliver(read_table(spark, options.input)).pages.count()} pages"
    )


def follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the build in the output up to date from a delivered page store, and list the URLs to fetch next."""
    now = datetime.now(UTC).replace(tzinfo=None)
    print(
        f"{CrawlStore(spark, options.input).follow(options.output, now, options.as_of).count()} URLs are due"
    )


def build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the matchup table from a Parquet fetch log, reusing the stages saved in the output."""
    events = options.events and read_url_list(spark, options.events)
    store = options.pages and PageStore.open(spark, options.pages)
    job = MatchupBuild(
        read_table(spark, options.input),
        options.output,
        options.as_of,
        events,
        options.update,
        store,
    )
    matchups = job.run(options.strict)
    if options.csv_file:
        write_csv_file(
            matchups.select(*LINK_KEYS, *MATCHUP_SCHEMA), LINK_KEYS, options.csv_file
        )
    for stage, outcome in job.stages.outcomes.items():
        print(f"{stage}: {outcome}")
    print(f"{matchups.count()} matchups, {job.rejects.count()} rejected pages")


def resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Finish earlier runs from their folders of JSON records and URL lists."""
    files = read_run_folders(spark, options.input)
    write_csv(
        list_run_folders(spark, options.input), join(options.output, "runs_found")
    )
    recover.resume_from_saved_records(files, join(options.output, "from_records"))
    if options.fetches:
        fetches = read_table(spark, options.fetches)
        store = PageStore.of(fetches)
        recover.build_from_saved_lists(
            files, fetches, join(options.output, "from_lists"), options.as_of, store
        )
        recover.finish_half_saved_runs(
            files, fetches, join(options.output, "from_profiles"), store
        )


def consolidate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the aligned ones of a folder of runs into one run of four single files, and build its matchups."""
    print(
        f"{recover.consolidate_saved_runs(read_run_folders(spark, options.input), options.output).count()} matchups"
    )


def finish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the matchups of one run from its two URL lists and two JSON arrays, which may have any size."""
    print(
        f"{recover.finish_saved_run(spark, options.input, options.output).count()} matchups"
    )


def prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a matchup table into the training table and its label lookup."""
    matchups = _load_input_table(spark, options, read_matchups_csv)
    in_bout = [
        name
        for name in matchups.columns
        if is_in_bout(name) and name not in IDENTIFIERS_SCHEMA
    ]
    prepare_training(
        matchups, options.output, also_drop=in_bout if options.pre_fight else ()
    )


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit the classifier on a training table, save it and print its held-out metrics."""
    train_and_evaluate(
        _load_input_table(spark, options, read_training_csv),
        options.output,
        _boosting_from_options(options),
    )
    _print_reports(spark, options.output)


def fit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Prepare and train from one keyless CSV file, in which every kept column but the label is a feature."""
    run_pipeline_from_csv(
        spark,
        options.input,
        options.output,
        _boosting_from_options(options),
        dict(options.column),
    )
    _print_reports(spark, join(options.output, "train"))


def explain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit the classifier on a training table, and write what each feature contributes to each prediction."""
    explain_predictions(
        _load_input_table(spark, options, read_training_csv),
        options.output,
        _boosting_from_options(options),
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build, prepare and train in turn from a Parquet fetch log, going on after an earlier stop."""
    run_pipeline_from_pages(
        read_table(spark, options.input),
        options.output,
        options.as_of,
        _boosting_from_options(options),
    )
    _print_reports(spark, join(options.output, "train"))


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score an unprepared matchup table with saved models, and write the predictions as CSV."""
    matchups, keys = ensure_key_columns(
        _load_input_table(spark, options, read_matchups_csv)
    )
    names = ("red_fighter_name", "blue_fighter_name")
    write_csv(
        with_predictions(load_model(spark, *options.model), matchups, *keys, *names),
        options.output,
    )


def _load_input_table(
    spark: SparkSession, options: argparse.Namespace, read_as_csv: Callable
) -> DataFrame:
    if options.format == "parquet":
        return read_table(spark, options.input)
    return materialize_result(
        lambda: read_as_csv(spark, options.input, dict(options.column))
    )


def _boosting_from_options(options: argparse.Namespace) -> Boosting:
    return Boosting(options.trees, options.max_depth, options.learning_rate)


def _print_reports(spark: SparkSession, folder: str) -> None:
    for name in REPORTS:
        path = join(folder, name)
        report = read_csv(
            spark, path, dict.fromkeys(read_csv_header(spark, path), "string")
        )
        print(name)
        (report.filter("scope = 'all'") if "scope" in report.columns else report).show(
            truncate=False
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cornerwise")
    subcommands = parser.add_subparsers(required=True)
    commands: dict[Job, argparse.ArgumentParser] = {}
    for job in (
        deliver,
        follow,
        build,
        resume,
        consolidate,
        finish,
        prepare,
        train,
        fit,
        explain,
        run,
        score,
    ):
        command = commands[job] = subcommands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.add_argument("input", help="the file or folder to read")
        command.add_argument("output", help="the folder to write to")
        command.set_defaults(job=job)

    def option(jobs: Sequence[Job], flag: str, **details) -> None:
        for job in jobs:
            commands[job].add_argument(flag, **details)

    builders = [follow, build, resume, run]
    option(
        builders,
        "--as-of",
        type=date.fromisoformat,
        help="the day for ages; today by default",
    )
    option(
        [build],
        "--strict",
        action="store_true",
        help="fail if any needed page is unusable",
    )
    option(
        [build],
        "--events",
        help="a list of event URLs to start from instead of the index pages",
    )
    option(
        [build],
        "--pages",
        help="a page store that holds all of the log, to use instead of making one",
    )
    option(
        [build],
        "--update",
        action="store_true",
        help="bring the saved stages up to date instead of reusing them",
    )
    option(
        [build],
        "--csv-file",
        help="a new file to which the 94 columns are also written, in the site's order",
    )
    option([resume], "--fetches", help="the fetch log, for runs that saved no bouts")
    readers = [prepare, train, explain, score]
    fitters = [train, fit, explain, run]
    option(
        readers,
        "--format",
        choices=["csv", "parquet"],
        default="csv",
        help="that of the input",
    )
    declared = {
        "action": "append",
        "nargs": 2,
        "default": [],
        "metavar": ("NAME", "TYPE"),
    }
    option(
        [*readers, fit],
        "--column",
        **declared,
        help="the type of a further CSV column; may be repeated",
    )
    option(
        [prepare],
        "--pre-fight",
        action="store_true",
        help="drop the features that describe the bout itself",
    )
    option(fitters, "--trees", type=int, default=Boosting.trees)
    option(fitters, "--max-depth", type=int, default=Boosting.max_depth)
    option(fitters, "--learning-rate", type=float, default=Boosting.learning_rate)
    option(
        [score],
        "--model",
        action="append",
        required=True,
        help="a saved model; repeat to apply several in turn",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    options = _build_parser().parse_args(arguments)
    options.job(start_session(f"cornerwise {options.job.__name__}"), options)
