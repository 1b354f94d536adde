"""Tests for connected components, link depths and fighter strengths on edge-case graphs."""

import random

import numpy as np
import pytest

from cornerwise.operators import graphs
from cornerwise.operators.strengths import fighter_strengths
from cornerwise.queries import scrapes
from cornerwise.queries.common_sql import latest_scrape_sql
from tests.support.compare import assert_rows, create_duckdb_connection, collect_rows
from tests.support.tables import make_df

RESULT_SCHEMA = {"red_url": "string", "blue_url": "string", "winner": "string"}


def reference_strengths(results: list[tuple[str, str]]) -> dict[str, float]:
    """Fit Bradley-Terry strengths to (winner, loser) pairs using Newton's method on the dense design matrix."""
    names = sorted({name for pair in results for name in pair})
    one_hot = dict(zip(names, np.eye(len(names))))
    pseudo_bouts = [sign * row for row in one_hot.values() for sign in (1, 1, -1, -1)]
    design_matrix = np.array(
        [one_hot[winner] - one_hot[loser] for winner, loser in results] + pseudo_bouts
    )
    ratings = np.zeros(len(names))
    for _ in range(60):
        loss_prob = 1 / (1 + np.exp(design_matrix @ ratings))
        ratings += np.linalg.solve(
            (design_matrix.T * loss_prob * (1 - loss_prob)) @ design_matrix,
            design_matrix.T @ loss_prob,
        )
    return dict(zip(names, np.exp(ratings)))


def assert_strengths(actual_df, results: list[tuple[str, str]]) -> None:
    rows = collect_rows(actual_df)
    assert {row["fighter_url"]: row["strength"] for row in rows} == pytest.approx(
        reference_strengths(results), rel=0.006
    )
    winners, losers = zip(*results)
    for row in rows:
        assert (row["wins"], row["losses"]) == (
            winners.count(row["fighter_url"]),
            losers.count(row["fighter_url"]),
        )


def test_strengths_match_reference_on_sample_data(spark, data_dir):
    results = create_duckdb_connection(data_dir).sql(
        f"""SELECT if(winner = 'Red', red_url, blue_url), if(winner = 'Red', blue_url, red_url)
        FROM {latest_scrape_sql("bout_scrapes", "fight_url")} WHERE winner IN ('Red', 'Blue') AND red_url <> blue_url"""
    )
    assert_strengths(scrapes.fighter_strengths(spark, data_dir), results.fetchall())


def test_strengths_with_many_rematches_and_undefeated_fighter(spark, as_if_large):
    results = (
        [("a", "b")] * 900
        + [("b", "a")] * 30
        + [("star", f"f{i}") for i in range(100)]
        + [("f1", "a")]
    )
    ignored_bouts = [
        ("a", "a", "Red"),
        ("x", None, "Red"),
        ("x", "y", "Draw"),
        ("x", "y", "red"),
    ]
    assert_strengths(
        fighter_strengths(
            make_df(
                spark,
                RESULT_SCHEMA,
                [(*pair, "Red") for pair in results] + ignored_bouts,
            )
        ),
        results,
    )


def test_graph_operators_return_no_rows_without_valid_bouts(spark):
    for operator in (fighter_strengths, graphs.opponent_groups, graphs.head_to_head):
        assert (
            collect_rows(operator(make_df(spark, RESULT_SCHEMA, [(None, None, "Red")])))
            == []
        )


def test_connected_components_converge_on_long_chain(spark, as_if_large):
    chain = [f"c{i:03}" for i in range(300)]
    random.Random(1).shuffle(chain)
    spokes = [f"s{i:02}" for i in range(60)]
    edges = [*zip(chain, chain[1:]), *(("star", spoke) for spoke in spokes)]
    edges += [("self", "self"), (None, "alone"), (None, None)]
    expected = [(name, "c000", 300, 299) for name in chain] + [
        (name, "s00", 61, 60) for name in [*spokes, "star"]
    ]
    components_df = graphs.opponent_groups(
        make_df(spark, RESULT_SCHEMA, [(*edge, "Draw") for edge in edges])
    )
    assert_rows(
        components_df, [*expected, ("self", "self", 1, 1), ("alone", "alone", 1, 1)]
    )


def test_common_opponents_count_distinct_fighters_not_bouts(spark):
    bouts = [
        ("a", "b", "Red"),
        ("b", "a", "Draw"),
        ("a", "c", "Red"),
        ("a", "c", "Red"),
    ]
    bouts += [("b", "c", "Blue"), ("c", "c", "Red")]
    expected = [
        ("a", "b", 2, 1, 0, 1, 1, 0),
        ("a", "c", 2, 2, 0, 1, 1, 1),
        ("b", "c", 1, 0, 1, 1, 0, 0),
    ]
    assert_rows(graphs.head_to_head(make_df(spark, RESULT_SCHEMA, bouts)), expected)


def test_link_depths_are_unbounded_and_handle_cycles(spark):
    chain = [
        (depth, f"p{depth}", "other", [f"p{depth + 1}", "p1", "home", None])
        for depth in range(1, 21)
    ]
    pages = [
        (0, "home", "index", ["p1", "p1", "nowhere"]),
        *chain,
        (99, "island", "bout", ["p5", "island"]),
    ]
    pages_df = make_df(
        spark,
        {
            "fetch_id": "bigint",
            "url": "string",
            "kind": "string",
            "hrefs": "array<string>",
        },
        pages,
    )
    expected = [
        (url, kind, None if url == "island" else depth) for depth, url, kind, _ in pages
    ]
    assert_rows(graphs.compute_link_depths(pages_df), expected)
