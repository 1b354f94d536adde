"""Extract raw text and links from HTML, the only step that Spark's built-in functions cannot handle.

Finding the end of an element depends on nesting, so each page is parsed in a single pass with a stack
of open tags. No DOM tree is built, and filtering, casting and joining are left to Spark.
"""

import re
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cornerwise.schemas import to_ddl
from cornerwise.session import use_small_batches

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MARKUP_PATTERN = re.compile(
    r"""<(?: script(?=[\s/>]).*?(?:</script\s*>|\Z)
           | style(?=[\s/>]).*?(?:</style\s*>|\Z)
           | (/?[a-z][^\s/>]*+ (?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >     # tag and attributes
           | !--.*?(?:-->|\Z)                                                     # comment
           | [!?/][^>]*+>?                                                        # declaration
           | [a-z].*                                                              # cut-off last tag
        )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME_PATTERN = re.compile(r"/?[^\s/>]*", re.ASCII)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:\A|[\s"'])/\Z""")

# HTML elements that have no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Limits for the per-task tag cache: number of entries, and characters per cached tag.
MAX_CACHED_TAGS = 4_096
MAX_CACHED_TAG_LENGTH = 512


class ElementSelector(NamedTuple):
    """Selects elements by tag and CSS classes. If `exact`, the class list must match exactly, including order."""

    tag: str
    classes: str = ""
    exact: bool = False

    def accepts(self, attributes: str) -> bool:
        """Return whether a start tag's attribute string has the required classes."""
        required_classes = self.classes.split()
        if not required_classes:
            return True
        if required_classes[-1] not in unescape(attributes):
            return False
        actual_classes = (_get_attribute(attributes, "class") or "").split()
        return (
            actual_classes == required_classes
            if self.exact
            else set(required_classes).issubset(actual_classes)
        )


class FieldSpec(NamedTuple):
    """Specifies the value to extract from each matching element, in document order.

    `take` is `href` for the link, `ends` for the full text stripped at both ends, or `nodes` for the
    full text with each text node stripped. If `first_in` is set, the field instead has one entry per
    matching container element: the value of the first match inside it, or null.
    """

    element: ElementSelector
    take: Literal["href", "ends", "nodes"]
    first_in: ElementSelector | None = None


PageLayout = dict[str, FieldSpec]

# (tag name, change in nesting depth, selectors that match this start tag)
_ParsedTag = tuple[str, int, list[ElementSelector]]


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(attributes)):
        if name.lower() == attribute_name:
            return unescape("".join(values))
    return None


class _TagCache(dict[str | None, _ParsedTag]):
    """Cache of parsed tags for one layout. Pages of a site share most tags, so this avoids reparsing them."""

    def __init__(self, layout: PageLayout):
        self._wanted = {
            selector
            for field in layout.values()
            for selector in (field.element, field.first_in)
            if selector
        }

    def __missing__(self, text: str | None) -> _ParsedTag:
        name, attributes = _split_tag(text or "")
        if name.startswith("/"):
            tag = name[1:], -1, []
        else:
            is_empty = (
                not name
                or name in _VOID_ELEMENTS
                or (
                    attributes.endswith("/")
                    and _SELF_CLOSING_PATTERN.search(attributes)
                )
            )
            selectors = [
                selector
                for selector in self._wanted
                if selector.tag == name and selector.accepts(attributes)
            ]
            tag = name, 0 if is_empty else 1, selectors
        if len(self) >= MAX_CACHED_TAGS:
            self.clear()
        if len(text or "") <= MAX_CACHED_TAG_LENGTH:
            self[text] = tag
        return tag


def _split_tag(text: str) -> tuple[str, str]:
    name = _TAG_NAME_PATTERN.match(text)[0]
    return name.lower(), text[len(name) :]


def _find_element_ranges(
    tags: list[_ParsedTag],
) -> tuple[dict[ElementSelector, list[int]], list[int]]:
    """Return the start indices in `tags` for each selector, and the end index for each start index."""
    starts = defaultdict(list)
    ends = [len(tags)] * len(tags)
    stack, open_counts = [], {}
    for index, (name, depth_change, selectors) in enumerate(tags):
        if depth_change >= 0:
            for selector in selectors:
                starts[selector].append(index)
            if depth_change:
                stack.append((name, index))
                open_counts[name] = open_counts.get(name, 0) + 1
            else:
                ends[index] = index
        elif open_counts.get(name):
            # An end tag implicitly closes any unclosed elements nested inside it.
            closed_name = None
            while closed_name != name:
                closed_name, start = stack.pop()
                open_counts[closed_name] -= 1
                ends[start] = index
    return starts, ends


def extract_fields(
    html: str, layout: PageLayout, tag_cache: _TagCache | None = None
) -> dict[str, list[str | None]]:
    """Extract the fields of one page, ignoring comments, scripts, styles and a truncated final tag.

    Pages with the same layout can share a `tag_cache`.
    """
    tag_cache = _TagCache(layout) if tag_cache is None else tag_cache
    tokens = _MARKUP_PATTERN.split(html)
    tags, texts_after = tokens[1::2], tokens[2::2]
    starts, ends = _find_element_ranges(list(map(tag_cache.__getitem__, tags)))

    def extract_content(start: int, mode: str) -> str | None:
        if mode == "href":
            return _get_attribute(_split_tag(tags[start])[1], "href")
        nodes = [
            unescape(text) if "&" in text else text
            for text in texts_after[start : ends[start]]
        ]
        return (
            "".join(nodes).strip() if mode == "ends" else "".join(map(str.strip, nodes))
        )

    def extract_values(field: FieldSpec) -> list[str | None]:
        if field.first_in is None:
            return [
                extract_content(start, field.take) for start in starts[field.element]
            ]
        match_starts = [*starts[field.element], len(tags)]
        first_matches = [
            (match_starts[bisect_right(match_starts, outer)], ends[outer])
            for outer in starts[field.first_in]
        ]
        return [
            extract_content(first, field.take) if first < end else None
            for first, end in first_matches
        ]

    return {name: extract_values(field) for name, field in layout.items()}


def with_extracted_fields(
    pages: DataFrame, layouts: dict[str, PageLayout]
) -> DataFrame:
    """Replace `html` with one string array column per field, using the layout for each page's `kind`.

    Fields that belong to other kinds are null, and pages whose kind has no layout are not parsed. All other
    pages are parsed exactly once regardless of downstream projections, in small batches regardless of partition size.
    """
    use_small_batches(pages.sparkSession)
    passthrough_schema = {name: dtype for name, dtype in pages.dtypes if name != "html"}
    fields_schema = {
        name: "array<string>" for layout in layouts.values() for name in layout
    }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsers = {
            kind: (layout, _TagCache(layout)) for kind, layout in layouts.items()
        }
        for batch in batches:
            rows = zip(batch["html"], batch["kind"].to_pylist())
            parsed_pages = [
                extract_fields(html.as_py(), *parsers[kind]) if kind in parsers else {}
                for html, kind in rows
            ]
            batch = batch.select(list(passthrough_schema))
            for name in fields_schema:
                values = pa.array(
                    [page.get(name) for page in parsed_pages], pa.list_(pa.string())
                )
                batch = batch.append_column(name, values)
            yield batch

    input_df = pages.withColumn(
        "html", when(col("kind").isin(*layouts), col("html")).otherwise("")
    )
    return input_df.mapInArrow(
        parse_batches, to_ddl(passthrough_schema | fields_schema)
    )
