"""Test publication page parsing. All markup in this module is synthetic."""

import random
from datetime import date

from firmlake.sources.pages import parse_pages
from tests.support.lakes import read_table_rows
from tests.support.pages import RELEASE_LABEL, ParsedPage

FRAGMENTS = [
    *(
        "<div>",
        "<div>",
        "<DIV id=a>",
        '<div class="">',
        "<div TEMPROP>",
        "<div/>",
        "</div>",
        "</div>",
        "</DIV >",
    ),
    *(
        "<p>",
        "</p>",
        "<b>",
        "</b>",
        "<br/>",
        "<!DOCTYPE html>",
        "<img alt='<div> <!--'>",
    ),
    *(
        RELEASE_LABEL,
        RELEASE_LABEL,
        "Data da &uacute;ltima ",
        "extra&#231;&#xE3;o:",
        " 05/01/2024",
        ":",
        "1 < 2",
        "\n",
    ),
    '<a class="external-link" href="a.zip">',
    "<A HREF='b&amp;c>.zip'\nCLASS='x external-link'>",
    "<a class = external-link href = d/e.zip?f=g>",
    '<a class="external-link" href>',
    '<a class="external-links" href="no">',
    '<a data-href="no" class="external-link" title=" href=no">',
    '<abbr class="external-link" href="no">',
    '<!-- <a class="external-link" href="no"> </div> -->',
    "<script>x = '<a class=external-link href=no><!--'</SCRIPT>",
    "<style>div > a {}</style>",
]


def collect_parsed_pages(spark, pages: list[str | None]) -> list:
    runs_df = spark.createDataFrame(list(enumerate(pages)), "run_id long, html string")
    return sorted(parse_pages(runs_df).collect())


def test_parse_pages_matches_reference_html_parser(spark, sample_lake):
    rng = random.Random(0)
    pages = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)]
    pages += [run["html"] for run in read_table_rows(sample_lake, "landing_runs")]
    actual_rows = collect_parsed_pages(spark, pages)
    assert sum(row.matches > 1 for row in actual_rows) > 10
    for html, row in zip(pages, actual_rows, strict=True):
        reference = ParsedPage(html or "")
        dates = reference.release_dates()
        assert (row.links, row.matches, row.published_text) == (
            reference.links,
            len(dates),
            [None, *dates][-1],
        ), html


def test_release_date_comes_from_last_plain_div_starting_with_label(spark):
    label = RELEASE_LABEL
    cases = {
        f"<div>{label} 10/02/2024</div>": (1, "10/02/2024", date(2024, 2, 10)),
        f"<div>{label} 10/02/2024</div><div>{label} 11/03/2024</div>": (
            2,
            "11/03/2024",
            date(2024, 3, 11),
        ),
        f"<div><div><b>{label}</b> 10/02/2024</div> fim</div>": (
            2,
            "10/02/2024",
            date(2024, 2, 10),
        ),
        f"<div>{label} 10/02/2024 12:30</div>": (1, "10/02/2024 12", None),
        f"<div>{label} 31/02/2024": (1, "31/02/2024", None),
        f'<div class="x">{label} 10/02/2024</div><div temprop="y">{label} 10/02/2024</div>': (
            0,
            None,
            None,
        ),
        f"<div> {label} 10/02/2024</div>": (0, None, None),
        f"<div></div>{label} 10/02/2024": (0, None, None),
        None: (0, None, None),
    }
    assert [
        (row.matches, row.published_text, row.published)
        for row in collect_parsed_pages(spark, list(cases))
    ] == [*cases.values()]


def test_handles_malformed_comment_endings_and_preserves_query_parameters(spark):
    link = (
        '<a class="external-link" href="a.zip?x=1&region=SP&copy=2&amp;y=&#65;&eacute">'
    )
    pages = [comment + link for comment in ("<!-->", "<!--->", "<!-- x --!>")]
    assert [row.links for row in collect_parsed_pages(spark, pages)] == [
        ["a.zip?x=1&region=SP&copy=2&y=Aé"]
    ] * 3


def test_truncated_page_keeps_preceding_links(spark):
    link = '<a class="external-link" href="a.zip">'
    endings = [
        '<a class="external-link" href="b.z',
        f"<!-- {link}",
        f"<script>{link}",
        "<a " * 50_000,
        "<!" * 50_000,
    ]
    assert [
        row.links
        for row in collect_parsed_pages(spark, [link + ending for ending in endings])
    ] == [["a.zip"]] * len(endings)
