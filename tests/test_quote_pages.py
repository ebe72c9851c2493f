"""Tests for parsing scraped pages. All pages are synthetic; some are deliberately malformed."""

import random
from html import unescape
from html.entities import html5

from pyspark.sql import functions as F

from barloom.functions.html import decode_entities
from barloom.schemas import INPUT_TABLES
from barloom.sources import quote_pages
from tests.builders import QUOTE_HEADER, day, make_df, make_quote_page, collect_sorted

URL = "https://quotes.example/daily?code=1&page="
BAR = ("2023.01.02", "1,200", "5", "1,100", "1,300", "0", "7")
PAGE = make_quote_page([BAR])


def make_first_pages_df(spark, **html_by_code):
    rows = [
        (n, code, 1, f"{URL}1", html)
        for n, (code, html) in enumerate(html_by_code.items())
    ]
    return make_df(spark, rows, INPUT_TABLES["quote_pages"])


def test_markup_variants_parse_to_same_bar(spark):
    ignored_table = "<table><tr><td>1</td></tr></table>"
    variants = {
        "plain": PAGE,
        "upper_case": PAGE.upper(),
        "reordered": make_quote_page([BAR[::-1]], header=QUOTE_HEADER[::-1]),
        "padded": make_quote_page(
            [[f"\n &nbsp;<b>{cell}</b>\xa0&#160;&#xA0;\t" for cell in BAR]]
        ),
        "entities": PAGE.replace("1,200", "&#49;&comma;2&#x30;0").replace(
            "날", "&#45216;"
        ),
        "split_by_tags": PAGE.replace("1,200", '1,<img alt="a>b">2<!-- 9 -->00'),
        "scripted": f"<script>'{ignored_table}{'x' * 500_000}'</script><!-- {ignored_table} -->{PAGE}",
        "sections": PAGE.replace("<table>", "<table ><caption>9</caption><thead>", 1),
        "open_cells": PAGE.replace("</td>", "").replace("</tr>", ""),
        "stray_text": PAGE.replace("</td>", "</td>9"),
    }
    for space in ("&NonBreakingSpace;", "&hairsp;", "&nbsp", "&#000160;", "&#x000A0;"):
        variants[space] = PAGE.replace("1,200", f"{space}1,200{space}")
    bars_df = quote_pages.parse_quote_bars(make_first_pages_df(spark, **variants))
    assert collect_sorted(bars_df) == [
        (code, day(2), 1100, 1300, 0, 1200, 7, 1) for code in sorted(variants)
    ]


def test_decode_entities_matches_html_unescape(spark):
    code_points = [
        *range(300),
        0xD7FF,
        0xD800,
        0xDFFF,
        0xFDD0,
        0xFEFF,
        0xFFFF,
        0x1F600,
        0x10FFFD,
    ]
    templates = "&#{};", "&#000000000000{}x", "&#x{:x};", "&#X00000000000{:X}"
    texts = [
        template.format(code_point)
        for code_point in (*code_points, 0x110000, 10**30)
        for template in templates
    ]
    texts += [f"a&{name}b" for name in html5]
    texts += [
        "&",
        "&#",
        "&#x;",
        "&;",
        "&&amp;amp;",
        "&notit;",
        "&unknown;",
        "&ampere=1&lt",
        "",
    ]
    df = make_df(spark, zip(texts), "text string")
    decoded = dict(collect_sorted(df.select("text", decode_entities(F.col("text")))))
    assert decoded == {text: unescape(text) for text in texts}


def test_cells_with_random_markup_round_trip(spark):
    rng = random.Random(8)

    def add_random_markup(text: str) -> str:
        templates = (
            "{0}",
            "{0}",
            "&#{1};",
            "&#x{1:X};",
            "<b>{0}</b>",
            "<wbr/>{0}",
            "<tt id='>'>{0}",
        )
        padding = (
            "",
            " ",
            "\r\n\t",
            "&nbsp;",
            "\N{IDEOGRAPHIC SPACE}",
            "<br>",
            "<!--<td>-->",
        )
        fragments = [
            rng.choice(templates).format(character, ord(character))
            for character in text
        ]
        return "".join(
            [*rng.choices(padding, k=2), *fragments, *rng.choices(padding, k=2)]
        )

    bars = [(day(n), *(rng.getrandbits(n % 64) for _ in range(6))) for n in range(300)]
    rows = [
        [f"{date:%Y.%m.%d}", *(f"{value:,}" for value in values)]
        for date, *values in bars
    ]
    page = make_quote_page(
        [map(add_random_markup, row) for row in rows],
        header=map(add_random_markup, QUOTE_HEADER),
    )
    parsed_df = quote_pages.parse_quote_bars(make_first_pages_df(spark, any=page))
    columns = "date", "close", "open", "high", "low", "volume"
    assert collect_sorted(parsed_df, *columns) == [(*bar[:2], *bar[3:]) for bar in bars]


def test_invalid_pages_and_rows_are_dropped(spark):
    invalid_cells = (
        "-",
        "N/A",
        "",
        "-5",
        "1.5",
        "1 2",
        ",",
        "9" * 19,
        "&unknown;1",
        "&#xD800;",
    )
    pages_df = make_first_pages_df(
        spark,
        missing=None,
        refused="<p>Too many requests</p>",
        cut_off=PAGE[: PAGE.index("</td></tr></table>")],
        second_table="<table></table>" + PAGE,
        other_header=make_quote_page([BAR], header="abcdefg"),
        extra_column=make_quote_page([(*BAR, "1")], header=(*QUOTE_HEADER, "x")),
        escaped_tag=make_quote_page([(BAR[0], "1,200&#60;td5", *BAR[3:])]),
        wrong_width=make_quote_page([BAR[:6], (*BAR, "1"), ()]),
        bad_dates=make_quote_page(
            [(text, *BAR[1:]) for text in ("2023.02.29", "2023-01-02", "23.1.2")]
        ),
        bad_numbers=make_quote_page(
            [(*BAR[:2], cell, *BAR[3:]) for cell in invalid_cells]
        ),
    )
    assert collect_sorted(quote_pages.parse_quote_bars(pages_df)) == []


def test_last_page_is_parsed_from_pagination_link(spark):
    def make_pager(cell: str) -> str:
        return f"<table><tr>{cell}</tr></table>"

    pages_df = make_first_pages_df(
        spark,
        usual=make_quote_page([], 3),
        unquoted=make_pager("<TD CLASS=pgRR><A HREF=?page=3>x</A></TD>"),
        two_classes=make_pager(
            "<td id=x class='end pgRR'>\n<img src=x><b>y</b><a href='?p=003'>x</a>"
        ),
        second_cell=make_pager(
            '<td class="pgRR"></td><td class="pgRR"><a href="?p=3">x</a></td>'
        ),
        other_class=make_pager('<td class="pgRRx"><a href="?p=3">x</a></td>'),
        next_cell=make_pager('<td class="pgRR"></td><td><a href="?p=3">x</a></td>'),
        nested=make_pager(
            '<td class="pgRR"><b><a href="?p=3">x</a></b></td><td><b></b><a href="=3">'
        ),
        negative=make_quote_page([], -3),
        too_large=make_quote_page([], 2**31),
        no_table='<td class="pgRR"><a href="?p=3">x</a></td>',
    )
    assert dict(
        collect_sorted(quote_pages.build_fetch_plan(pages_df), "code", "last_page")
    ) == {
        **dict.fromkeys(["usual", "unquoted", "two_classes", "second_cell"], 3),
        **dict.fromkeys(
            ["other_class", "next_cell", "nested", "negative", "too_large"], 1
        ),
    }


def test_fetch_plan_includes_all_pages_of_long_history(spark):
    fetch_plan_df = quote_pages.build_fetch_plan(
        make_first_pages_df(spark, long=make_quote_page([], 20_001))
    )
    assert collect_sorted(fetch_plan_df, "page", "url", "landed") == [
        (page, f"{URL}{page}", page == 1) for page in range(1, 20_002)
    ]
