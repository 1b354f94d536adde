"""Tests for the physical plan properties that determine performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from cornerwise.queries import features, pages, scores, scrapes

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def list_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_pages_use_predicate_pushdown_deduplicate_before_shuffle_and_parse_once(
    spark, small_dir, explain
):
    plan = explain(pages.bout_headers(spark, small_dir))
    assert "EqualTo(status,200)" in plan
    expensive_operators = [
        "BroadcastHashJoin",
        "SortAggregate",
        "Exchange",
        "SortAggregate",
        "MapInArrow",
    ]
    assert [
        node for node in list_plan_operators(plan) if node in expensive_operators
    ] == expensive_operators
    assert not re.search(r"^Condition.*regexp_extract", plan, re.MULTILINE)


def test_query_prunes_unused_columns(spark, small_dir, explain):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        explain(scrapes.reach_advantage_by_class(spark, small_dir)),
    )
    scanned_columns = {
        column for schema in schemas for column in re.findall(r"(\w+):", schema)
    }
    url_columns = {"fight_url", "fighter_url", "red_url", "blue_url"}
    assert scanned_columns == url_columns | {
        "scrape_id",
        "scraped_at",
        "winner",
        "weight_class",
        "reach_cm",
    }


def test_both_profile_joins_are_salted(spark, skewed_dir, explain):
    join_keys = re.findall(
        r"^Left keys.*",
        explain(scrapes.attach_profiles(spark, skewed_dir)),
        re.MULTILINE,
    )
    assert len(join_keys) == 2 and all("_lane" in line for line in join_keys)


@pytest.mark.parametrize(
    "query", [features.stratified_split, features.assemble_features]
)
def test_fitted_transforms_do_not_shuffle(spark, small_dir, explain, query):
    assert "Exchange" not in explain(query(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [scrapes.head_to_head, scrapes.attach_profiles_as_of, scores.compare_models],
)
def test_pairwise_queries_avoid_cross_joins_and_single_partitions(
    spark, small_dir, explain, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition", explain(query(spark, small_dir))
    )
