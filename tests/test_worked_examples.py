"""Check queries against hand-computed results on a small synthetic dataset."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from cornerwise import schemas
from cornerwise.operators.splits import measure_split_leakage
from cornerwise.queries import features, saved_files, scores, scrapes, streams
from tests.support.compare import assert_rows
from tests.support.tables import make_arrow_table, at_hour, make_df

NAN, JULY = float("nan"), 200 * 24


def make_bout(
    scrape_id: int,
    hour: int,
    url: str,
    red_url: str,
    blue_url: str | None,
    winner: str,
    **overrides,
) -> dict:
    defaults = {
        "gender": "Men",
        "weight_class": "Light",
        "method": "KO",
        "is_title_bout": 0,
        "total_rounds": 3,
    }
    defaults |= {"finish_round": 1, "fight_duration_seconds": 60}
    keys = {
        "scrape_id": scrape_id,
        "scraped_at": at_hour(hour),
        "fight_url": url,
        "red_url": red_url,
        "blue_url": blue_url,
    }
    return defaults | keys | {"winner": winner} | overrides


def make_totals(red: tuple[int, ...], blue: tuple[int, ...]) -> dict:
    """Build bout totals from each corner's strikes landed/attempted, takedowns landed/attempted and submission attempts."""
    totals = dict.fromkeys(schemas.CORNER_TOTALS_SCHEMA, 0)
    for corner, (landed, attempted, *grappling_stats) in {
        "red": red,
        "blue": blue,
    }.items():
        corner_stats = dict(
            zip(
                ("takedowns_landed", "takedowns_attempted", "submission_attempts"),
                grappling_stats,
            )
        )
        for strike_type in ("significant", "total"):
            corner_stats |= {
                f"{strike_type}_strikes_landed": landed,
                f"{strike_type}_strikes_attempted": attempted,
            }
        totals |= {
            f"{corner}_fight_{name}": value for name, value in corner_stats.items()
        }
    return totals


def make_profile(
    scrape_id: int,
    hour: int,
    url: str,
    stance: str | None,
    reach: float | None,
    wins: int = 0,
) -> dict:
    keys = {"scrape_id": scrape_id, "scraped_at": at_hour(hour), "fighter_url": url}
    return keys | {"stance": stance, "reach_cm": reach, "wins": wins, "losses": 0}


def make_matchup(
    row_id: int,
    hour: int,
    winner: str,
    stance: str | None,
    weight_class: str | None,
    reach: float | None,
) -> dict:
    keys = {"row_id": row_id, "scraped_at": at_hour(hour)}
    return keys | {
        "winner": winner,
        "red_stance": stance,
        "weight_class": weight_class,
        "red_reach_cm": reach,
    }


BOUTS = [
    make_bout(1, 1, "a", "ada", "bea", "Blue"),
    make_bout(
        2, 5, "a", "ada", "bea", "Red", finish_round=2, fight_duration_seconds=300
    )
    | make_totals((30, 60, 1, 4, 1), (10, 40, 0, 2, 0)),
    make_bout(3, 2, "b", "cy", "ada", "Blue", fight_duration_seconds=300)
    | make_totals((5, 10, 1, 2, 0), (15, 30, 2, 1, 0)),
    make_bout(4, 3, "c", "ada", "cy", "Red"),
    make_bout(
        5, 4, "c", "ada", "cy", "Draw", method="", is_title_bout=1, finish_round=5
    ),
    make_bout(6, 6, "d", "dee", None, "Red", gender="Women", weight_class="")
    | make_totals((0, 0), (0, 0)),
]
PROFILES = [
    make_profile(1, 0, "ada", "", NAN),
    *[make_profile(2, 1, "ada", None, None)] * 2,
    make_profile(3, 3, "ada", "Orthodox", 180, wins=2),
    make_profile(4, 9, "bea", "Southpaw", 170),
    make_profile(5, 2, "cy", "", 190),
]
MATCHUPS = [
    make_matchup(1, 0, "Red", "orthodox", "Light", 1),
    make_matchup(2, 1, "Blue", "Southpaw", "Light", 3),
    make_matchup(3, 2, "Draw", None, "Catch", NAN),
    *(
        make_matchup(4 + i, JULY, "Red", "Southpaw", None, reach)
        for i, reach in enumerate((2, 4, 6))
    ),
]
SCORES = [
    *[(1, "keen", "a", None, at_hour(1), 1, 0, 0.25)] * 2,
    (2, "keen", "a", None, at_hour(7 * 24), 1, 1, 1.0),
    (3, "keen", "b", None, at_hour(2), 0, 0, 0.2),
    (4, "keen", "c", None, at_hour(3), 1, None, NAN),
    *(
        (5 + i, "red", url, None, at_hour(i), label, 1, 0.9)
        for i, (url, label) in enumerate(zip("abc", (1, 0, 1)))
    ),
]
FETCHES = [
    (1, "kept", at_hour(1), 200, ""),
    (2, "kept", at_hour(2), 500, ""),
    (3, "down", at_hour(1), 200, None),
]
FETCHES += [(4, "down", at_hour(1), None, None)] * 2
TABLES = {
    "bout_scrapes": (schemas.BOUT_SCRAPES, [*BOUTS, BOUTS[2]]),
    "profile_scrapes": (schemas.PROFILE_SCRAPES, PROFILES),
    "matchups": (schemas.MATCHUPS, MATCHUPS),
    "holdout_scores": (schemas.HOLDOUT_SCORES, SCORES),
    "page_fetches": (schemas.PAGE_FETCHES_SCHEMA, FETCHES),
    "stage_files": (
        schemas.STAGE_FILES,
        [(1, "fight_urls.txt", at_hour(0), "kept\n\n down \nnew\nkept")],
    ),
}

# Maps each query to (columns to select, filter condition, expected rows).
EXPECTED = {
    scrapes.reach_advantage_by_class: ("*", "true", [("Light", 2, 1, 0.5)]),
    scrapes.stance_win_rates: (
        "*",
        "true",
        [
            ("Orthodox", "Southpaw", 1, 1, 0, 1),
            ("Unknown", "Orthodox", 1, 0, 1, 0),
            ("Orthodox", "Unknown", 1, 0, 0, None),
            ("Unknown", "Unknown", 1, 1, 0, 1),
        ],
    ),
    scrapes.outcome_rollup: (
        "*",
        "NOT gender <=> 'Women' OR level = 3",
        [
            (3, "Men", "Light", "KO", 2, 1, 1, 0, 0, 1.5, 300),
            (3, "Men", "Light", None, 1, 0, 0, 1, 1, 5, 60),
            (3, "Women", None, "KO", 1, 1, 0, 0, 0, 1, 60),
            (2, "Men", "Light", None, 3, 1, 1, 1, 1, 8 / 3, 300),
            (1, "Men", None, None, 3, 1, 1, 1, 1, 8 / 3, 300),
            (0, None, None, None, 4, 2, 1, 1, 1, 2.25, 180),
        ],
    ),
    scrapes.profile_history: (
        "version, valid_from, valid_to, scrapes, stance",
        "fighter_url = 'ada'",
        [(1, at_hour(0), at_hour(3), 2, None), (2, at_hour(3), None, 1, "Orthodox")],
    ),
    scrapes.changed_results: (
        "*",
        "true",
        [
            ("a", "Blue", "Red", 1, at_hour(5), "flipped"),
            ("c", "Red", "Draw", 1, at_hour(4), "lost"),
        ],
    ),
    scrapes.validate_bouts: (
        "*",
        "true",
        [
            ("b", "landed_over_attempted"),
            ("c", "no_totals"),
            ("c", "round_over_limit"),
            ("d", "missing_link"),
            ("d", "no_profile"),
        ],
    ),
    scrapes.stale_profiles: (
        "*",
        "true",
        [("cy", at_hour(3), at_hour(2)), ("dee", at_hour(6), None)],
    ),
    scrapes.career_rates_from_bouts: (
        "*",
        "fighter_url IN ('ada', 'dee')",
        [
            ("ada", 2, 15, 3, 0.5, 1, 0.7, 3, 0.6, 0.75, 1),
            ("dee", 1, 1, 0, None, 0, None, 0, None, None, 0),
        ],
    ),
    scrapes.form_before_bout: (
        "*",
        "fight_url IN ('b', 'c')",
        [
            ("b", "red", "cy", 0, 0, 0, 0, None, None),
            ("b", "blue", "ada", 1, 1, 0, 1, 3_600, 20),
            ("c", "red", "ada", 2, 2, 0, 2, 3_600, 15),
            ("c", "blue", "cy", 1, 0, 1, 0, 3_600, -10),
        ],
    ),
    streams.stream_fighter_tallies: (
        "*",
        "true",
        [
            ("ada", 3, 2, 0, 1),
            ("bea", 1, 0, 1, 0),
            ("cy", 2, 0, 1, 1),
            ("dee", 1, 1, 0, 0),
        ],
    ),
    features.category_vocabularies: (
        "pos, indicator, row_count",
        "true",
        [
            (0, "red_stance_Southpaw", 4),
            (1, "red_stance_Unknown", 1),
            (2, "red_stance_orthodox", 1),
            (0, "blue_stance_Unknown", 6),
            (0, "weight_class_Light", 2),
        ],
    ),
    features.feature_drift: (
        "*",
        "column_name = 'red_reach_cm'",
        [("red_reach_cm", 2, 3, 2 / 3, False)],
    ),
    streams.stream_feature_moments: (
        "month, present, missing, mean, deviation",
        "column_name = 'red_reach_cm'",
        [(date(2024, 1, 1), 2, 1, 2, 1), (date(2024, 7, 1), 3, 0, 4, (8 / 3) ** 0.5)],
    ),
    scores.best_thresholds: (
        "*",
        "true",
        [("keen", 3, 0.2, 1, 2 / 3), ("red", 3, -1, 2 / 3, 2 / 3)],
    ),
    scores.calibration_table: (
        "*",
        "true",
        [("keen", 2, 2, 0.225, 0.5), ("keen", 9, 1, 1, 1), ("red", 9, 3, 0.9, 2 / 3)],
    ),
    scores.compare_models: ("*", "true", [("keen", "red", 2, 1, 1, 0, 0, 1)]),
    streams.stream_model_accuracy: (
        "period_start, scores, correct",
        "model_name = 'keen'",
        [
            (date(2023, 12, 11), 2, 1),
            (date(2023, 12, 18), 3, 2),
            (date(2023, 12, 25), 3, 2),
            (date(2024, 1, 1), 3, 2),
            (date(2024, 1, 8), 1, 1),
        ],
    ),
    saved_files.saved_url_lookup: (
        "pos, outcome, fetch_id, status",
        "true",
        [
            (0, "ok", 1, 200),
            (2, "fetch_failed", 4, None),
            (3, "not_fetched", None, None),
            (4, "ok", 1, 200),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("worked")
    for name, (schema, rows) in TABLES.items():
        pq.write_table(make_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(spark, worked_dir, query):
    columns, condition, expected_rows = EXPECTED[query]
    assert_rows(
        query(spark, worked_dir).filter(condition).select(*columns.split(", ")),
        expected_rows,
    )


def test_best_threshold_is_at_least_as_accurate_as_default(spark, data_dir):
    assert (
        scores.best_thresholds(spark, data_dir)
        .filter("accuracy < accuracy_at_half")
        .isEmpty()
    )


def test_leakage_requires_training_row_with_same_features_and_label(spark):
    rows = [
        (1, 5, "train"),
        (1, 5, "test"),
        (1, 5, "test"),
        (1, 6, "test"),
        (1, 6, "test"),
        (0, 5, "test"),
    ]
    rows += [(0, None, "train"), (0, None, "test")]
    split_df = make_df(
        spark, {schemas.LABEL: "int", "age": "int", "side": "string"}, rows
    )
    assert_rows(
        measure_split_leakage(split_df, ["age"]), [(1, 4, 2, 0.5), (0, 2, 1, 0.5)]
    )
