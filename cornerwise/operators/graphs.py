"""Graph algorithms over the fighter-opponent graph and the page link graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from cornerwise.operators.matchups import explode_fighter_urls
from cornerwise.operators.skew import (
    HotKeys,
    detect_hot_keys,
    get_hot_key_threshold,
    in_tasks_for,
    lookup_join,
    salted_join,
)
from cornerwise.sources.folders import (
    materialize,
    materialize_with_count,
    materialize_result,
    release,
)

# The breadth-first search prunes links to visited pages once the newly visited pages reach this fraction of the
# unvisited ones, and at least every LEVELS_PER_PLAN levels, so that the query plan stays small at any depth.
MIN_PRUNE_FRACTION = 0.25
LEVELS_PER_PLAN = 8


def head_to_head(bouts: DataFrame) -> DataFrame:
    """Compute the head-to-head record and results against common opponents for each pair of fighters who met.

    A common opponent forms a triangle. Each edge is stored only under its lower-degree fighter, which
    bounds every adjacency list by the square root of twice the edge count, regardless of degree skew.
    Intersecting the adjacency lists of an edge's endpoints then finds each triangle exactly once (Schank
    and Wagner, 2005).
    """
    winner_url_sql = "CASE winner WHEN 'Red' THEN red_url WHEN 'Blue' THEN blue_url END AS winner_url"
    meetings = bouts.filter("red_url <> blue_url").selectExpr(
        "least(red_url, blue_url) AS first_url",
        "greatest(red_url, blue_url) AS second_url",
        winner_url_sql,
    )
    pairings = materialize(
        meetings.groupBy("first_url", "second_url").agg(
            expr("count(*) AS meetings"),
            expr("count_if(winner_url = first_url) AS first_wins"),
            expr("count_if(winner_url = second_url) AS second_wins"),
        )
    )
    common_opponents = (
        _common_opponent_results(pairings)
        .groupBy("first_url", "second_url")
        .agg(
            expr("count(*) AS common_opponents"),
            expr("count_if(first_beat) AS first_beat"),
            expr("count_if(second_beat) AS second_beat"),
        )
    )
    return pairings.join(common_opponents, ["first_url", "second_url"], "left").fillna(
        0
    )


def _common_opponent_results(pairings: DataFrame) -> DataFrame:
    """Return one `first_url, second_url, first_beat, second_beat` row per pairing and common opponent."""
    endpoints = pairings.selectExpr("explode(array(first_url, second_url)) AS url")
    hot_keys = detect_hot_keys(endpoints)
    degrees = endpoints.groupBy("url").count()
    for end in ("first", "second"):
        pairings = salted_join(
            pairings,
            degrees.toDF(f"{end}_url", f"{end}_degree"),
            f"{end}_url",
            "inner",
            hot_keys,
        )
    endpoints_sql = ", ".join(
        f"struct({end}_degree AS degree, {end}_url AS url, {end}_wins > 0 AS won)"
        for end in ("first", "second")
    )
    # A triangle's vertices are a, b and c in ascending order of degree; ab holds a's results against b.
    oriented = pairings.selectExpr(
        f"least({endpoints_sql}) AS low", f"greatest({endpoints_sql}) AS high"
    )
    outcome_sql = "struct(low.won AS won, high.won AS lost)"
    directed_edges = materialize(
        oriented.selectExpr("low.url AS a", "high.url AS b", f"{outcome_sql} AS ab")
    )
    adjacency = directed_edges.groupBy("a").agg(
        expr("map_from_entries(collect_list(struct(b, ab)))")
    )
    with_a_neighbours = directed_edges.join(adjacency.toDF("a", "a_met"), "a")
    with_neighbours = salted_join(
        with_a_neighbours,
        adjacency.toDF("b", "b_met"),
        "b",
        "inner",
        hot_keys,
        spread_by=["a"],
    )
    triangles = with_neighbours.selectExpr(
        "a",
        "b",
        "ab",
        """inline(transform(array_intersect(map_keys(a_met), map_keys(b_met)),
                            c -> struct(c AS c, a_met[c] AS ac, b_met[c] AS bc)))""",
    )
    triangle_edges = triangles.selectExpr(
        "stack(3, a, b, ac.won, bc.won, a, c, ab.won, bc.lost, b, c, ab.lost, ac.lost) AS (x, y, x_beat, y_beat)"
    )
    return triangle_edges.selectExpr(
        "least(x, y) AS first_url",
        "greatest(x, y) AS second_url",
        "IF(x < y, x_beat, y_beat) AS first_beat",
        "IF(x < y, y_beat, x_beat) AS second_beat",
    )


def connected_components(edges: DataFrame, size: int | None = None) -> DataFrame:
    """Return `node, component` for a two-column edge list, ignoring self-loops and edges with a null endpoint.

    Each iteration contracts every node into its lowest-hash neighbour and drops the edges between merged
    nodes. The graph shrinks geometrically, so even a long chain needs few iterations (Bögeholz,
    Brand and Todor, 2020). `size` is an upper bound on the edge count, if known.
    """
    contractions, to_release = [], []
    edges = edges.toDF("node", "other")
    for iteration in count():
        symmetric_edges = edges.filter("node <> other").selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        arcs = symmetric_edges.distinct()
        arcs, size = materialize_with_count(
            arcs if size is None else in_tasks_for(arcs, 2 * size)
        )
        release(*to_release)
        to_release = [arcs]
        if size == 0:
            break
        # Use each hash order twice: the first iteration contracts a hub, the second its remaining neighbours.
        rank_exprs = (
            f"struct(xxhash64({iteration // 2}, {end}) AS rank, {end} AS name)"
            for end in ("node", "other")
        )
        representative = expr(f"min(least({', '.join(rank_exprs)})).name AS component")
        mapping = materialize(
            in_tasks_for(arcs.groupBy("node").agg(representative), size)
        )
        hot_keys = (
            detect_hot_keys(arcs.select("node"))
            if size > get_hot_key_threshold(edges.sparkSession)
            else HotKeys()
        )
        for end in ("node", "other"):
            arcs = salted_join(
                arcs, mapping.toDF(end, f"{end}_into"), end, "inner", hot_keys
            )
        edges = arcs.selectExpr("node_into AS node", "other_into AS other")
        contractions.append((mapping, size))

    components = arcs.toDF("node", "component")
    for mapping, size in reversed(contractions):
        hot_keys = (
            None if size > get_hot_key_threshold(edges.sparkSession) else HotKeys()
        )
        resolved = salted_join(
            mapping.toDF("node", "via"),
            components.toDF("via", "component"),
            "via",
            hot=hot_keys,
        )
        components = resolved.selectExpr(
            "node", "coalesce(component, via) AS component"
        )
    return components


def opponent_groups(bouts: DataFrame) -> DataFrame:
    """Assign each fighter to a connected component of the opponent graph, identified by its smallest URL."""
    edges = materialize(bouts.select("red_url", "blue_url"))
    # Attribute each bout to only one of its fighters, so that a group's sum counts each bout once.
    bout_credits = edges.selectExpr(
        "coalesce(red_url, blue_url) AS fighter_url", "1 AS credit"
    )
    fighters = (
        explode_fighter_urls(edges)
        .unionByName(bout_credits, allowMissingColumns=True)
        .filter("fighter_url IS NOT NULL")
        .groupBy("fighter_url")
        .agg(F.count("credit").alias("credits"))
    )
    with_component = fighters.join(
        connected_components(edges).toDF("fighter_url", "component"),
        "fighter_url",
        "left",
    )
    members = materialize(
        with_component.withColumn("component", coalesce("component", "fighter_url"))
    )
    groups = members.groupBy("component").agg(
        F.min("fighter_url").alias("group_url"),
        F.count("*").alias("group_fighters"),
        F.sum("credits").alias("group_bouts"),
    )
    return salted_join(members.drop("credits"), groups, "component", "inner").drop(
        "component"
    )


def compute_link_depths(pages: DataFrame) -> DataFrame:
    """Return `url, kind, depth`, where `depth` is the shortest path from an index page along the pages' `hrefs`.

    Runs a breadth-first search until the frontier is empty. Links are not shuffled while the frontier is
    small enough to broadcast, and are pruned as their targets are visited. Pages are keyed by fetch ID,
    which is much shorter than the URL.
    """
    return materialize_result(lambda: _breadth_first_search(pages))


def _breadth_first_search(pages: DataFrame) -> DataFrame:
    keyed_pages = pages.selectExpr(
        "fetch_id AS page", "url", "kind", "array_distinct(hrefs) AS hrefs"
    )
    pages, n_unvisited = materialize_with_count(keyed_pages)
    outlinks = pages.selectExpr("page", "explode(hrefs) AS url")
    targets = pages.filter("kind <> 'index'").selectExpr("url", "page AS target")
    links = materialize(salted_join(outlinks, targets, "url", "inner").drop("url"))

    frontier = visited = pages.filter("kind = 'index'").selectExpr("page", "0 AS depth")
    recent, n_recent = frontier.limit(0), 0
    for depth in count(1):
        neighbours = (
            lookup_join(links, frontier.select("page"), "page", "left_semi")
            .selectExpr("target AS page")
            .distinct()
        )
        frontier, size = materialize_with_count(
            neighbours.join(recent, "page", "left_anti").withColumn("depth", lit(depth))
        )
        if size == 0:
            return pages.join(visited.union(recent), "page", "left").select(
                "url", "kind", "depth"
            )
        recent = recent.union(frontier)
        n_recent = n_recent + size
        if n_recent >= MIN_PRUNE_FRACTION * n_unvisited or depth % LEVELS_PER_PLAN == 0:
            pruned = materialize(
                lookup_join(
                    links, recent.selectExpr("page AS target"), "target", "left_anti"
                )
            )
            release(links)
            links = pruned
            visited = materialize(visited.union(recent))
            n_unvisited = n_unvisited - n_recent
            recent, n_recent = frontier.limit(0), 0
