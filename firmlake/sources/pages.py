"""Extract the download links and release date from fetched publication pages.

Spark's built-in functions can't handle nested HTML elements and entities, so this step runs in Python on
Arrow batches. Each page is parsed once; all downstream logic uses Spark expressions.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from html.entities import html5
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from firmlake.functions.dates import parse_page_date
from firmlake.operators.partitions import ensure_scan_parallelism
from firmlake.sources.schemas import schema_of
from firmlake.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# The publisher's markup conventions: the CSS class of download links, the release date label,
# and the attributes that exclude a div from release date matching.
LINK_CLASS = "external-link"
RELEASE_LABEL = "Data da última extração:"
EXCLUDING_ATTRIBUTES = ("class", "temprop")

_PARSED_PAGE_SCHEMA = schema_of(
    ("links", ArrayType(StringType())), ("matches", IntegerType()), "published_text"
)

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))                                  # a comment
      | (script|style)(?=[\s/>]){_TAG_BODY_PATTERN}>.*?(?:</\1\s*>|\Z)      # an element that holds code
      | (/?[a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>                            # a tag: its name and its attributes
      | [!?/][^>]*+>                                                # a declaration
      | [!?/a-z].*                                                  # markup that the page ends in
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_PATTERN = re.compile(r"&(?:#[xX]?[0-9a-fA-F]+;?|([0-9A-Za-z]++(?:;|(?!=))))")

# Number of parsed anchors cached per task. Pages from the same release share most of their anchors.
_ANCHOR_CACHE_SIZE = 1 << 14


def parse_pages(runs: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the fields parsed from it. Malformed HTML never raises an error.

    ``links``: the download links in document order. ``matches``: the number of release date elements.
    ``published_text`` and ``published``: the value of the last match, as text and as a date.
    """
    schema = StructType([*runs.drop("html").schema, *_PARSED_PAGE_SCHEMA])
    pages = ensure_scan_parallelism(runs).mapInArrow(_parse_page_batches, schema)
    return pages.withColumn("published", parse_page_date("published_text"))


def _parse_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    extract_link_cached = lru_cache(_ANCHOR_CACHE_SIZE)(_extract_download_link)
    for batch in batches:
        links, match_counts, published_texts = [], [], []
        for html in batch["html"]:
            tokens = _MARKUP_PATTERN.split(html.as_py() or "")
            text_nodes, tags = tokens[0::4], list(zip(tokens[2::4], tokens[3::4]))
            hrefs = (
                extract_link_cached(body) for name, body in tags if name in ("a", "A")
            )
            dates = _extract_release_dates(list(map(unescape, text_nodes)), tags)
            links.append([href for href in hrefs if href is not None])
            match_counts.append(len(dates))
            published_texts.append(dates[-1] if dates else None)
        yield (
            batch.drop_columns(["html"])
            .append_column("links", pa.array(links, pa.list_(pa.string())))
            .append_column("matches", pa.array(match_counts, pa.int32()))
            .append_column("published_text", pa.array(published_texts, pa.string()))
        )


def _extract_download_link(anchor: str) -> str | None:
    attributes = _parse_attributes(anchor)
    return (
        attributes.get("href")
        if LINK_CLASS in attributes.get("class", "").split()
        else None
    )


def _extract_release_dates(
    text_nodes: list[str], tags: list[tuple[str | None, str | None]]
) -> list[str]:
    """Extract the date text from each ``div`` that starts with the release label and has no excluding attribute.

    The date runs from the label to the next colon, if any. ``text_nodes`` holds the text around the ``tags``.
    An end tag closes the innermost open element with that name, along with any unclosed descendants.
    """
    text = "".join(text_nodes)
    last_label_offset = text.rfind(RELEASE_LABEL)
    start_offsets = {}
    end_offsets = {}
    tag_stack = []
    open_counts = Counter()
    for tag_index, ((name, body), offset) in enumerate(
        zip(tags, accumulate(map(len, text_nodes)))
    ):
        if offset > last_label_offset and len(end_offsets) == len(start_offsets):
            break
        name = (name or "").lower()
        if name.startswith("/"):
            closed_name = None
            while open_counts[name[1:]] and closed_name != name[1:]:
                closed_name, start_tag_index = tag_stack.pop()
                open_counts[closed_name] -= 1
                if start_tag_index in start_offsets:
                    end_offsets[start_tag_index] = offset
        elif name and body.strip() != "/":
            tag_stack.append((name, tag_index))
            open_counts[name] += 1
            has_release_label = name == "div" and text.startswith(RELEASE_LABEL, offset)
            if has_release_label and _parse_attributes(body).keys().isdisjoint(
                EXCLUDING_ATTRIBUTES
            ):
                start_offsets[tag_index] = offset
    div_texts = (
        text[start : end_offsets.get(tag_index)]
        for tag_index, start in start_offsets.items()
    )
    return [
        div_text.split(":", 2)[1].strip()
        for div_text in div_texts
        if div_text.startswith(RELEASE_LABEL)
    ]


def _parse_attributes(body: str) -> dict[str, str]:
    return {
        name.lower(): _ENTITY_PATTERN.sub(_decode_entity, "".join(value))
        for name, *value in _ATTRIBUTE_PATTERN.findall(body)
    }


def _decode_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute. Names must match in full and not precede ``=``, so ``&region=SP`` is preserved."""
    return html5.get(entity[1], entity[0]) if entity[1] else unescape(entity[0])
