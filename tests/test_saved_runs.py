"""Check saved-run queries against plain Python reference parsers, including on synthetic malformed files."""

import json
import math

import pyarrow.parquet as pq
import pytest

from cornerwise.operators import saved_runs
from cornerwise.plans.csv_features import build_features_from_csv
from cornerwise.plans.recover import (
    consolidate_saved_runs,
    finish_half_saved_runs,
    finish_saved_run,
)
from cornerwise.queries import saved_files
from cornerwise.schemas import BOUT_SCHEMA, CORNERS, STAGE_FILES
from cornerwise.session import configured
from cornerwise.sources import run_files, saved_csv
from cornerwise.sources.folders import materialize
from cornerwise.sources.run_files import (
    BOUT_FILE,
    BOUT_URLS_FILE,
    EVENT_URLS_FILE,
    FIGHTER_URLS_FILE,
    MATCHUP_FILE,
    PROFILE_FILE,
    read_run_folders,
    list_run_folders,
)
from cornerwise.sources.tables import read_table
from cornerwise.sources.url_lists import saved_url_lines
from tests.support.compare import assert_rows, collect_rows
from tests.support.outputs import read_csv_records
from tests.support.pages import (
    make_bout_url,
    render_bout_page,
    make_fetch_log,
    make_fighter_url,
    render_fighter_page,
)
from tests.support.plain_crawl import plain_crawl, reference_matchup, with_arrays
from tests.support.plain_files import ReferenceRun, load_reference_runs
from tests.support.tables import make_arrow_table, at_hour, make_df, block_size_settings

INVALID_RECORD_ARRAYS = [
    *(
        "",
        "null",
        '{"name": "A"}',
        "[1]",
        "[null]",
        '["{}"]',
        "[[{}]]",
        "[{}, 2]",
        "[{},]",
        "[{'name': 'A'}]",
    ),
    *(
        '[{"name": "A"}, {"na',
        "[{}] trailing",
        "[{}][{}]",
        "[{}]}",
        '[{"wins": 01}]',
        '[{"name": "a\nb"}]',
    ),
    *(
        '[{"name":"a"}], "x": 1',
        '[{"name":"a"}],"closed":true} junk',
        '[{}], "records": [{}]',
        '[{"age": +INF}]',
    ),
    *(
        "[,{}]",
        "[{}{}]",
        "[{}",
        "[{}}]",
        "[{]}]",
        '[{"a": "}]',
        ",{}]",
        '{"a": [{}]}[]',
        "[2, {}]",
        "\ufeff[{}]",
        "}",
    ),
]
EDGE_CASE_PROFILES = [
    {
        "name": ' Å "q" \\ \n\U0001f94a',
        "wins": 3.0,
        "losses": "4",
        "age": 3.5,
        "reach_cm": float("nan"),
    },
    {
        "name": "NaN",
        "stance": float("nan"),
        "wins": True,
        "losses": 2**40,
        "height_cm": [1],
        "weight_kg": 0.1 + 0.2,
    },
    {
        "name": "",
        "stance": None,
        "wins": 1e2,
        "height_cm": 180,
        "weight_kg": "NaN",
        "reach_cm": 1e-7,
    },
    {
        "other": {"wins": 1},
        "name": "}]Infinity[{",
        "age": math.inf,
        "height_cm": math.inf,
        "reach_cm": -math.inf,
    },
]
EDGE_CASE_BOUTS = [
    {
        "red_knockdowns": 2,
        "red_fight_knockdowns": 1,
        "blue_knockdowns": None,
        "blue_fight_knockdowns": 1,
    },
    {
        "red_takedown_attempts": 5,
        "blue_takedown_attempts": 2,
        "red_reversals": float("nan"),
        "red_fight_reversals": 1,
    },
]
DUPLICATE_NAME_PROFILES = json.dumps(
    [{"name": name, "wins": wins} for name, wins in zip("AABBC", (1, 1, 2, 3, 4))]
)
NAMED_BOUTS = json.dumps(
    [
        {"red_fighter_name": "A", "blue_fighter_name": "B"} | EDGE_CASE_BOUTS[1],
        {"blue_fighter_name": "D"},
    ]
)
EDGE_CASE_CSVS = [
    "",
    "winner,red_age\n",
    "\ufeffwinner\n\ufeffRed",
    'winner,red_age,extra,winner\r\nRed,3.0,1,second\r\n\r\n"a,""b""\r\nc", 4 ,"",\nshort\nBlue,1,2,3,4\nBlue,3.5\n,--',
    'event_name,red_reach_cm,method\nback\\slash,1e2,5"\n"N/A",-.5, x \n"'
    + "long " * 20_000
    + '",+7.,\n,,\n',
    "winner,red_stance,blue_stance\n",
    "red_stance,winner,blue_stance,red_reach_cm,blue_reach_cm,reach_advantage,defense_diff,a.`b,same,none,"
    "winner_encoded\n1,Red,,180,170,x,1,p,0.1,,9\n2,Blue,Switch, 190,,y,N/A,,0.1"
    "\n3,Draw,,150,175,z,4,q,0.1\n,Red\n,Red,,,,,,,,,,long",
    "winner,red_stance,blue_stance,red_reach_cm,blue_reach_cm,reach_advantage\nRed,,,1,--,5\nBlue,,,2,3,7",
]
EDGE_CASE_RUNS = [
    *({PROFILE_FILE: text, BOUT_FILE: text} for text in INVALID_RECORD_ARRAYS),
    *({MATCHUP_FILE: text} for text in EDGE_CASE_CSVS),
    {
        BOUT_URLS_FILE: "",
        FIGHTER_URLS_FILE: "",
        PROFILE_FILE: " [ ] ",
        BOUT_FILE: "[]\n",
        EVENT_URLS_FILE: "\n",
    },
    {
        EVENT_URLS_FILE: "a\rb\r\n\n c d \t\r\r\nü e",
        PROFILE_FILE: DUPLICATE_NAME_PROFILES,
        BOUT_FILE: NAMED_BOUTS,
    },
    *(
        {BOUT_URLS_FILE: urls, FIGHTER_URLS_FILE: "r\n\nr2\nb2"}
        | {
            PROFILE_FILE: json.dumps(EDGE_CASE_PROFILES),
            BOUT_FILE: json.dumps(EDGE_CASE_BOUTS),
        }
        for urls in ("x\ny\n", "y\n\n", "z\nz")
    ),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd-runs")
    files = [
        (run_id, name, at_hour(0), text)
        for run_id, run in enumerate(EDGE_CASE_RUNS)
        for name, text in run.items()
    ]
    pq.write_table(make_arrow_table(STAGE_FILES, files), folder / "stage_files.parquet")
    return str(folder)


@pytest.fixture(params=["data_dir", "odd_dir"])
def runs_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_read_url_lists(spark, runs_dir):
    expected = [
        (run_id, name, *line)
        for run_id, run in load_reference_runs(runs_dir).items()
        for name in run.texts
        for line in enumerate(run.lines(name) if name.endswith(".txt") else [])
    ]
    assert_rows(saved_files.read_url_lists(spark, runs_dir), expected)


def test_read_saved_profiles(spark, runs_dir, tmp_path):
    runs = load_reference_runs(runs_dir)
    expected = [
        {"run_id": run_id, "pos": pos, "bout_pos": pos // 2, "corner": CORNERS[pos % 2]}
        | profile
        for run_id, run in runs.items()
        for pos, profile in enumerate(run.profiles())
    ]
    assert_rows(saved_files.read_saved_profiles(spark, runs_dir, tmp_path), expected)
    invalid = [
        (run_id, run.texts.get(PROFILE_FILE))
        for run_id, run in runs.items()
        if run.objects(PROFILE_FILE) is None
    ]
    quarantine_df = read_table(spark, tmp_path / "quarantine").select(
        "run_id", "content"
    )
    assert_rows(
        quarantine_df, [(run_id, text) for run_id, text in invalid if text is not None]
    )


def test_migrate_saved_bouts(spark, runs_dir):
    runs = load_reference_runs(runs_dir).items()
    expected = [
        {"run_id": run_id, "pos": pos} | bout
        for run_id, run in runs
        for pos, bout in enumerate(run.bouts())
    ]
    assert_rows(saved_files.migrate_saved_bouts(spark, runs_dir), expected)


def test_audit_saved_runs(spark, runs_dir):
    expected = []
    for run_id, run in load_reference_runs(runs_dir).items():
        corrupt_count = sum(
            name in run.texts and run.objects(name) is None
            for name in (PROFILE_FILE, BOUT_FILE)
        )
        missing_stages = [
            stage for stage, length in run.lengths().items() if length is None
        ]
        expected.append(
            (
                run_id,
                *run.lengths().values(),
                corrupt_count,
                [*missing_stages, "combine"][0],
                run.is_aligned(),
            )
        )
    assert_rows(saved_files.audit_saved_runs(spark, runs_dir), expected)


def reference_keyed_bouts(runs: dict[int, ReferenceRun]) -> list[dict]:
    latest_by_url = {}
    for _, run_id in sorted(
        (run.times[BOUT_FILE], key) for key, run in runs.items() if run.is_aligned()
    ):
        fighter_urls = iter(runs[run_id].lines(FIGHTER_URLS_FILE))
        for pos, (url, bout) in enumerate(
            zip(runs[run_id].lines(BOUT_URLS_FILE), runs[run_id].bouts())
        ):
            urls = {
                "fight_url": url,
                "red_url": next(fighter_urls) or None,
                "blue_url": next(fighter_urls) or None,
            }
            latest_by_url[url] = (
                bout
                | urls
                | {
                    "run_id": run_id,
                    "pos": pos,
                    "copies": latest_by_url.get(url, {}).get("copies", 0) + 1,
                }
            )
    return [latest_by_url[url] for url in sorted(latest_by_url) if url]


def test_key_saved_bouts(spark, runs_dir, tmp_path):
    runs = load_reference_runs(runs_dir)
    assert_rows(
        saved_files.key_saved_bouts(spark, runs_dir, tmp_path),
        reference_keyed_bouts(runs),
    )
    excluded_runs = [(run_id,) for run_id, run in runs.items() if not run.is_aligned()]
    assert_rows(
        read_table(spark, tmp_path / "runs_left_out").select("run_id"), excluded_runs
    )


def test_consolidate_saved_runs(spark, runs_dir, tmp_path):
    runs = load_reference_runs(runs_dir)
    bouts = []
    profiles = []
    expected = []
    for bout_pos, bout in enumerate(reference_keyed_bouts(runs)):
        for corner in CORNERS:
            if bout[f"{corner}_fight_takedowns_attempted"] is None:
                bout[f"{corner}_fight_takedowns_attempted"] = bout[
                    f"{corner}_fight_takedown_attempts"
                ]
        bouts.append({name: bout[name] for name in BOUT_SCHEMA})
        profiles += runs[bout["run_id"]].profiles()[2 * bout["pos"] :][:2]
        expected.append(
            reference_matchup(bout, *profiles[-2:]) | {"bout_pos": bout_pos}
        )
    assert_rows(saved_files.consolidate_saved_runs(spark, runs_dir, tmp_path), expected)
    assert len(read_csv_records(tmp_path / "matchups_csv")) == len(expected) > 0
    assert read_table(spark, tmp_path / "runs_left_out").count() == sum(
        not run.is_aligned() for run in runs.values()
    )

    contents = {
        path.name: path.read_bytes().decode()
        for path in (tmp_path / "runs/merged").glob("[a-z]*")
    }
    assert set(contents) == {BOUT_URLS_FILE, FIGHTER_URLS_FILE, BOUT_FILE, PROFILE_FILE}
    assert (
        json.loads(contents[BOUT_FILE]) == bouts
        and json.loads(contents[PROFILE_FILE]) == profiles
    )
    assert contents[PROFILE_FILE].startswith('[\n    {\n        "name": ')
    assert contents[FIGHTER_URLS_FILE] == "".join(
        f"{row[f'{corner}_url'] or ''}\n" for row in expected for corner in CORNERS
    )
    with configured(spark, block_size_settings(len(contents[BOUT_FILE]) // 9)):
        assert_rows(
            saved_files.consolidate_saved_runs(spark, tmp_path / "runs", tmp_path),
            expected,
        )


def test_merged_run_is_empty_without_aligned_runs(spark, tmp_path):
    assert (
        collect_rows(
            consolidate_saved_runs(
                make_df(spark, STAGE_FILES, [(1, BOUT_URLS_FILE, at_hour(0), "a")]),
                tmp_path,
            )
        )
        == []
    )
    assert json.loads((tmp_path / "runs/merged" / BOUT_FILE).read_text()) == []


def test_finish_saved_run_raises_on_missing_profile(spark, tmp_path):
    for name, text in {
        BOUT_URLS_FILE: "a",
        FIGHTER_URLS_FILE: "r\nb",
        BOUT_FILE: "[{}]",
        PROFILE_FILE: "[{}]",
    }.items():
        (tmp_path / name).write_text(text)
    with pytest.raises(ValueError, match="profiles: 1, bouts: 1"):
        finish_saved_run(spark, tmp_path, tmp_path / "out")


def test_resume_from_saved_records(spark, runs_dir):
    expected = []
    for run_id, run in load_reference_runs(runs_dir).items():
        bouts, profiles = run.bouts(), run.profiles()
        for pos, bout in enumerate(bouts if len(profiles) == 2 * len(bouts) else []):
            expected.append(
                {"run_id": run_id, "bout_pos": pos}
                | reference_matchup(bout, *profiles[2 * pos :][:2])
            )
    assert_rows(saved_files.resume_from_saved_records(spark, runs_dir), expected)


def test_realign_saved_runs(spark, runs_dir):
    def find_unique_profile(name: str | None, profiles: list[dict]) -> dict | None:
        matches = [profile for profile in profiles if name and profile["name"] == name]
        return (
            matches[0]
            if matches and all(profile == matches[0] for profile in matches)
            else None
        )

    expected = []
    for run_id, run in load_reference_runs(runs_dir).items():
        bouts, profiles = run.bouts(), run.profiles()
        for pos, bout in enumerate(
            bouts if run.lengths()["profiles"] not in (None, 2 * len(bouts)) else []
        ):
            corner_profiles = [
                find_unique_profile(bout[f"{corner}_fighter_name"], profiles)
                for corner in CORNERS
            ]
            expected.append(
                {"run_id": run_id, "bout_pos": pos}
                | reference_matchup(bout, *corner_profiles)
            )
    assert any(row["red_total_wins"] for row in expected)
    assert_rows(saved_files.realign_saved_runs(spark, runs_dir), expected)


def test_realign_preserves_legacy_takedown_attempts(spark, odd_dir):
    attempt_cols = [
        f"{prefix}fight_takedown_attempts{suffix}"
        for prefix, suffix in [("red_", ""), ("", "_difference")]
    ]
    assert_rows(
        saved_files.realign_saved_runs(spark, odd_dir).select(*attempt_cols),
        [(5, 3), (None, None)],
    )


def test_invalid_runs_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    saved_files.resume_from_saved_records(spark, odd_dir, tmp_path)
    fault_counts_df = (
        read_table(spark, tmp_path / "quarantine").groupBy("fault").count()
    )
    assert_rows(
        fault_counts_df,
        [("corrupt_file", len(INVALID_RECORD_ARRAYS)), ("misaligned", 1)],
    )


def test_build_from_saved_lists(spark, any_dir, tmp_path):
    crawl, entries = plain_crawl(any_dir), []
    for run_id, run in load_reference_runs(any_dir).items():
        if not {PROFILE_FILE, BOUT_FILE} & set(run.texts):
            discovered_urls = [
                url
                for event in run.lines(EVENT_URLS_FILE) or []
                for url in crawl.bouts_of(event)
            ]
            urls = (
                run.lines(BOUT_URLS_FILE)
                if BOUT_URLS_FILE in run.texts
                else discovered_urls
            )
            entries += [
                {"run_id": run_id, "bout_pos": pos, "fight_url": url}
                for pos, url in enumerate(urls)
            ]
    assert_rows(
        saved_files.build_from_saved_lists(spark, any_dir, tmp_path),
        crawl.matchups(entries),
    )
    rejects_df = (
        read_table(spark, tmp_path / "rejects")
        .filter("stage = 'bout'")
        .select("run_id", "pos", "url")
    )
    assert_rows(
        rejects_df,
        [
            tuple(entry.values())
            for entry in entries
            if entry["fight_url"] not in crawl.bouts
        ],
    )


def test_read_matchup_csv(spark, runs_dir):
    runs = load_reference_runs(runs_dir).items()
    expected = [
        {"run_id": run_id} | with_arrays(row)
        for run_id, run in runs
        for row in run.csv_matchups()
    ]
    assert_rows(saved_files.read_matchup_csv(spark, runs_dir), expected)


def test_invalid_csv_records_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    saved_files.read_matchup_csv(spark, odd_dir, tmp_path)
    expected = [
        (3, "too many fields", "Blue,1,2,3,4"),
        (4, "red_age is no int", "Blue,3.5"),
        (5, "red_age is no int", ",--"),
        (4, "too many fields", ",Red,,,,,,,,,,long"),
        (0, "blue_reach_cm is no double", "Red,,,1,--,5"),
    ]
    assert_rows(read_table(spark, tmp_path / "quarantine").drop("run_id"), expected)


def test_infer_csv_types(spark, runs_dir):
    expected = [
        (run_id, *column)
        for run_id, run in load_reference_runs(runs_dir).items()
        for column in run.csv_types()
    ]
    assert_rows(saved_files.infer_csv_types(spark, runs_dir), expected)


def test_run_folders_match_stage_files_table(spark, odd_dir, tmp_path):
    root = tmp_path / "saved runs"
    files = [
        (run_id, name, text)
        for run_id, run in enumerate(EDGE_CASE_RUNS)
        for name, text in run.items()
    ]
    for run_id, name, text in [*files, (0, "notes.md", "skipped")]:
        (root / str(run_id)).mkdir(parents=True, exist_ok=True)
        (root / str(run_id) / name).write_bytes(text.encode())
    files_df = read_run_folders(spark, root)
    assert dict(files_df.dtypes) == STAGE_FILES
    assert_rows(files_df.drop("saved_at"), files)
    assert all(
        row["saved_at"] for row in collect_rows(files_df.filter("content <> ''"))
    )
    assert_rows(
        saved_files.audit_saved_runs(spark, root),
        collect_rows(saved_files.audit_saved_runs(spark, odd_dir)),
    )


def test_files_split_across_tasks_match_unsplit_files(
    spark, odd_dir, tmp_path, monkeypatch
):
    root = tmp_path / "saved + runs"
    for run_id, run in enumerate(EDGE_CASE_RUNS):
        (root / str(run_id)).mkdir(parents=True)
        for name, text in run.items():
            (root / str(run_id) / name).write_bytes(text.encode())
    monkeypatch.setattr(run_files, "CSV_RECORDS_PER_ROW", 2)
    with configured(
        spark,
        block_size_settings(20_000)
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"},
    ):
        split_df = materialize(read_run_folders(spark, root))
    unsplit_df = run_files.load_run_files(spark, odd_dir)
    assert split_df.count() > unsplit_df.count()
    readers = [
        saved_runs.saved_profiles,
        saved_runs.saved_bouts,
        saved_runs.audit_runs,
        saved_runs.pairing_faults,
    ]
    for reader in (
        *readers,
        saved_url_lines,
        saved_csv.saved_matchups,
        saved_csv.inferred_types,
    ):
        assert_rows(reader(split_df), collect_rows(reader(unsplit_df)))
    invalid = collect_rows(saved_runs.find_invalid_files(unsplit_df, PROFILE_FILE))
    assert_rows(
        saved_runs.find_invalid_files(split_df, PROFILE_FILE).drop("content"), invalid
    )


def test_run_folders_are_read_regardless_of_name(spark, tmp_path):
    names = ["1", "01", "-1", "2024-07-01", "run_b", "_old", "a+b 100% é"]
    for name in names:
        (tmp_path / name).mkdir()
        (tmp_path / name / BOUT_URLS_FILE).write_text(name)
        (tmp_path / name / EVENT_URLS_FILE).write_text("")
    joined_df = read_run_folders(spark, tmp_path).join(
        list_run_folders(spark, tmp_path), "run_id", "full"
    )
    assert_rows(
        joined_df.select("folder", "content"),
        [(name, text) for name in names for text in (name, "")],
    )
    assert_rows(joined_df.filter("run_id >= 0").select("run_id"), [(1,), (1,)])


def test_features_from_saved_csv(spark, runs_dir, tmp_path):
    runs = {
        run_id: run
        for run_id, run in load_reference_runs(runs_dir).items()
        if MATCHUP_FILE in run.texts
    }
    expected = [
        (run_id, *row) for run_id, run in runs.items() for row in run.csv_features()
    ]
    assert_rows(
        saved_files.features_from_saved_csv(spark, runs_dir, tmp_path), expected
    )
    runs_missing_cols = [
        (run_id,)
        for run_id, run in runs.items()
        if {"winner", "red_stance", "blue_stance"} - set(run.csv_table()[0])
    ]
    assert_rows(
        read_table(spark, tmp_path / "quarantine")
        .filter("pos IS NULL")
        .select("run_id"),
        runs_missing_cols,
    )


def test_csv_features_write_fitted_statistics_and_levels(spark, tmp_path):
    text = "winner,red_stance,blue_stance,odds,city\nRed,A,,1,Rome\nBlue,A,,3,\nDraw,B,,,Oslo\nRed,A,,1,Rome,more"
    build_features_from_csv(
        make_df(spark, STAGE_FILES, [(7, MATCHUP_FILE, at_hour(0), text)]), tmp_path
    )
    assert_rows(
        read_table(spark, tmp_path / "statistics"), [(7, "odds", 2, 2, (2 / 3) ** 0.5)]
    )
    levels = [
        ("red_stance", "A", 2),
        ("red_stance", "B", 1),
        ("blue_stance", "Unknown", 3),
        ("city", "Rome", 1),
    ]
    assert_rows(read_table(spark, tmp_path / "levels").drop("run_id"), levels)
    assert_rows(
        read_table(spark, tmp_path / "quarantine"),
        [(7, 3, "too many fields", "Red,A,,1,Rome,more")],
    )


def test_profiles_only_run_is_completed_from_fetched_pages(spark, tmp_path):
    site = {
        make_bout_url("a"): render_bout_page(["ada", "bea"]),
        make_bout_url("bad"): "",
        make_bout_url("down"): 503,
        make_fighter_url("ada"): render_fighter_page(),
    }
    bout_urls = [
        make_bout_url("a"),
        "",
        make_bout_url("bad"),
        make_bout_url("down"),
        make_bout_url("a"),
    ]
    runs = [
        {
            BOUT_URLS_FILE: "\n".join(bout_urls),
            PROFILE_FILE: json.dumps([{"wins": wins} for wins in range(9)]),
        },
        {BOUT_URLS_FILE: make_bout_url("a"), PROFILE_FILE: "[{}, {"},
        {
            BOUT_URLS_FILE: make_bout_url("a"),
            PROFILE_FILE: "[{}, {}]",
            BOUT_FILE: "[{}]",
        },
        {BOUT_URLS_FILE: make_bout_url("a")},
    ]
    file_rows = [
        (run_id, name, at_hour(0), text)
        for run_id, run in enumerate(runs)
        for name, text in run.items()
    ]
    files_df = make_df(spark, STAGE_FILES, file_rows)
    result_df = finish_half_saved_runs(files_df, make_fetch_log(spark, site), tmp_path)
    expected = [
        (0, "ok", make_fighter_url("ada"), 0, -1),
        (1, "not_fetched", None, 2, -1),
        (2, "malformed", None, 4, -1),
        (3, "fetch_failed", None, 6, -1),
        (4, "ok", make_fighter_url("ada"), 8, None),
    ]
    assert_rows(
        result_df.select(
            "bout_pos", "outcome", "red_url", "red_total_wins", "total_wins_difference"
        ),
        expected,
    )
    assert_rows(
        read_table(spark, tmp_path / "rejects"),
        [(0, pos, bout_urls[pos], expected[pos][1]) for pos in (1, 2, 3)],
    )
    assert_rows(read_table(spark, tmp_path / "quarantine").select("run_id"), [(1,)])
    assert_rows(read_table(spark, tmp_path / "uneven_runs"), [(0, 5, 9)])
    finish_half_saved_runs(files_df, make_fetch_log(spark, {}), tmp_path)
    assert_rows(
        read_table(spark, tmp_path / "matchups").select("bout_pos"), [(0,), (4,)]
    )


def test_rerunning_recovery_uses_newly_fetched_pages(spark, tmp_path):
    bout_urls = [make_bout_url(name) for name in ("kept", "late", "mended", "broken")]
    files_df = make_df(
        spark,
        STAGE_FILES,
        [
            (1, BOUT_URLS_FILE, at_hour(0), "\n".join(bout_urls)),
            (1, PROFILE_FILE, at_hour(0), "[]"),
        ],
    )
    first_crawl = {
        make_bout_url("kept"): render_bout_page(),
        make_bout_url("mended"): "",
        make_bout_url("broken"): render_bout_page(),
    }
    second_crawl = {
        make_bout_url("late"): render_bout_page(),
        make_bout_url("mended"): render_bout_page(),
        make_bout_url("broken"): "",
    }
    for crawls, outcomes in [
        ([first_crawl], "ok not_fetched malformed ok"),
        ([first_crawl, second_crawl], "ok ok ok malformed"),
    ]:
        result_df = finish_half_saved_runs(
            files_df, make_fetch_log(spark, *crawls), tmp_path
        )
        assert_rows(
            result_df.select("bout_pos", "outcome"), enumerate(outcomes.split())
        )
    assert_rows(
        read_table(spark, tmp_path / "matchups").select("bout_pos"), [(0,), (1,), (2,)]
    )
