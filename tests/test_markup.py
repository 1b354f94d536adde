"""Tests for HTML field extraction. The malformed markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cornerwise.functions.markup import (
    MAX_CACHED_TAGS,
    MAX_CACHED_TAG_LENGTH,
    ElementSelector,
    FieldSpec,
    _TagCache,
    extract_fields,
    with_extracted_fields,
)
from cornerwise.session import BATCH_BYTES, BATCH_BYTES_SETTING
from tests.support.compare import assert_rows
from tests.support.plain_crawl import reference_fields

LAYOUT = {
    "ends": FieldSpec(ElementSelector("i", "x"), "ends"),
    "nodes": FieldSpec(ElementSelector("i", "x"), "nodes"),
    "any_order": FieldSpec(ElementSelector("a", "x y"), "href"),
    "exact": FieldSpec(ElementSelector("a", "x y", exact=True), "href"),
    "per_row": FieldSpec(
        ElementSelector("a", "x y", exact=True),
        "href",
        first_in=ElementSelector("tr", "row"),
    ),
}


@pytest.mark.parametrize(
    ("html", "field", "expected"),
    [
        ("<i class=x> Round: <b> 3 </b>&nbsp;</i>", "ends", ["Round:  3"]),
        ("<i class=x> Round: <b> 3 </b>&nbsp;</i>", "nodes", ["Round:3"]),
        ("<i class=x>a<i>b</i>c</i>d", "ends", ["abc"]),
        ("<div><i class=x>a<br>b</div>c", "ends", ["ab"]),
        ("<i class=x>cut off<a href='", "ends", ["cut off"]),
        ("<i class=x>a</p>b</i>", "ends", ["ab"]),
        ("<i class=x>1 < 2 &amp;amp; 3</i>", "ends", ["1 < 2 &amp; 3"]),
        ("<i class=x>a <!-- </i> --> b<script>'</i>'</script></i>", "nodes", ["ab"]),
        ("<i class='x'/>a<i class=x></i>", "ends", ["", ""]),
        ("<i class=X>a</i><i class=x_first>b</i><b class=x>c</b>", "ends", []),
        ("<a class='y z x' href=1><a class='x' href=2>", "any_order", ["1"]),
        (
            "<a class='y x' href=1><A HREF=http://h/ CLASS=' x\n y'><a class='x y'>",
            "exact",
            ["http://h/", None],
        ),
        (
            '<a title="more >" data-href="#" class="x y" href="?a&amp;b">',
            "exact",
            ["?a&b"],
        ),
        (
            "<!-- <a class='x y' href=1> --><SCRIPT><a class='x y' href=2></script >",
            "exact",
            [],
        ),
        (
            "<tr class=row><a class='x y'><a class='x y' href=2></tr><a class='x y' href=3>",
            "per_row",
            [None],
        ),
        (
            "<tr class=row></tr><tr class=row><td><a class='x y' href=1></tr>",
            "per_row",
            [None, "1"],
        ),
        ("", "ends", []),
    ],
)
def test_extract_fields(html, field, expected):
    assert extract_fields(html, LAYOUT)[field] == expected


FRAGMENTS = [
    *(
        "<i class=x>",
        '<I CLASS="z x">',
        "<i>",
        "</i>",
        "</I >",
        "<i class='x'/>",
        "<div>",
        "</div>",
        "<br>",
        "</p>",
    ),
    *(
        "<a class='x y' href='u&amp;v'>",
        '<a href=w class="y x">',
        '<a class="x  y" title=">">',
        "</a>",
    ),
    *(
        "<tr class=row>",
        "</tr>",
        "<!-- <i class=x> -->",
        "<script>'</i>'</script>",
        "<style>i > b {}</style>",
    ),
    *(" ", "\n", "text", "&nbsp;", "&#233;", " < ", ">", " "),
]


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_arbitrary_nesting_matches_reference_tree_parser(html):
    assert extract_fields(html, LAYOUT) == reference_fields(html, LAYOUT)


@pytest.mark.parametrize(
    "pieces",
    [["<a "], ["<!--"], ['<a b="'], ["<p>", "</b>"], ["<tr class=row>"]],
    ids=["tags", "comments", "quotes", "stray end tags", "rows"],
)
def test_unclosed_markup_is_parsed_in_linear_time(pieces):
    html = "".join(piece * 100_000 for piece in pieces)
    start_time = time.process_time()
    extract_fields(html, LAYOUT)
    assert time.process_time() - start_time < 3


def test_tag_shared_across_pages_is_parsed_once(monkeypatch):
    original_accepts = ElementSelector.accepts
    calls = []
    monkeypatch.setattr(
        ElementSelector,
        "accepts",
        lambda selector, text: calls.append(text) or original_accepts(selector, text),
    )
    tag_cache = _TagCache(LAYOUT)
    assert [
        extract_fields(f"<i class=x>{n}</i>", LAYOUT, tag_cache)["ends"]
        for n in range(3)
    ] == [["0"], ["1"], ["2"]]
    assert calls == [" class=x"]


def test_tag_cache_is_bounded_without_dropping_links():
    tag_cache = _TagCache(LAYOUT)
    links = [*map(str, range(2 * MAX_CACHED_TAGS + 5)), "u" * MAX_CACHED_TAG_LENGTH]
    assert (
        extract_fields(
            "".join(f"<a class='x y' href={link}>" for link in links), LAYOUT, tag_cache
        )["exact"]
        == links
    )
    assert (
        len(tag_cache) <= MAX_CACHED_TAGS
        and max(map(len, tag_cache)) <= MAX_CACHED_TAG_LENGTH
    )


def test_extraction_limits_arrow_batch_size(spark, monkeypatch):
    html_expr = "concat('<i class=x>', id, '</i>', repeat(' ', 100000)) AS html"
    pages_df = spark.range(0, 100, 1, 1).selectExpr("id", "'page' AS kind", html_expr)
    original_map_in_arrow = type(pages_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 2 * BATCH_BYTES:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(pages_df), "mapInArrow", checked_map_in_arrow)
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert_rows(
        with_extracted_fields(pages_df, {"page": LAYOUT}).select("id", "ends"),
        [(n, [str(n)]) for n in range(100)],
    )
