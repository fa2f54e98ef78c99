"""Tests for parsing numbers, names and markup from scraped text. The malformed inputs are synthetic."""

import time
import unicodedata

import pytest
from forecourt.functions.numbers import price_amount, tolerant_number, whole_number
from forecourt.functions.text import folded, plain_words, province
from forecourt.plans.cleaning import parse_listings
from forecourt.sources.literals import create_literal_df
from tests.odd_tables import NO_BREAK
from tests.support import make_raw_listing, collect_tuples, write_tables

NFD_LOCATION = unicodedata.normalize("NFD", "Yến Lụa")

PARSER_CASES = {
    "whole_number": (
        whole_number,
        {
            "45000": 45_000,
            " +7\t": 7,
            "-5": -5,
            "45.000": 45,
            "7.": 7,
            str(2**63 - 1): 2**63 - 1,
        }
        | dict.fromkeys(
            [
                "",
                ".5",
                "45,000",
                "45000 km",
                "1e5",
                "1.2.3",
                "٤٥",
                f"7{NO_BREAK}",
                str(2**63),
                None,
            ]
        ),
    ),
    "price_amount": (
        price_amount,
        {"450.000.000 đ": 450_000_000, "4.5 đ đ": 45, "-1 đ": -1}
        | dict.fromkeys(
            [
                "450,000,000 đ",
                f"450.000{NO_BREAK}đ",
                "450.000đ",
                "1 tỷ",
                " đ",
                "9" * 25,
                None,
            ]
        ),
    ),
    "tolerant_number": (
        lambda text: tolerant_number(text, "km"),
        dict.fromkeys(["45000", "45.000", "45,000km", f" 45.000{NO_BREAK}km\n"], 45_000)
        | dict.fromkeys(
            ["45.00", "1.234,567", "1234.567", "+45", "45 KM", "km", "9" * 25, None]
        ),
    ),
    "plain_words": (
        plain_words,
        {
            "★ Xe 1.5\r\n\tđẹp !!": "Xe 15 đẹp",
            NFD_LOCATION: "Yen Lua",
            f"a{NO_BREAK}b_2²": "ab2²",
            "🔥": "",
            None: None,
        },
    ),
    "province": (
        province,
        {
            "1, Quận 2,  Yến Lụa ": "Yến Lụa",
            "Yến Lụa": "Yến Lụa",
            "Quận 2,": "",
            None: None,
        },
    ),
    "folded": (
        folded,
        dict.fromkeys([NFD_LOCATION, f" YẾN{NO_BREAK} Lụa\t"], "yến lụa")
        | {"Yen": "yen", None: None},
    ),
}


@pytest.mark.concurrent
@pytest.mark.parametrize("name", PARSER_CASES)
def test_parser_returns_expected_values(spark, name):
    parser, expected = PARSER_CASES[name]
    assert (
        dict(
            collect_tuples(
                create_literal_df(spark, zip(expected), "text string").select(
                    "text", parser("text")
                )
            )
        )
        == expected
    )


@pytest.mark.concurrent
def test_parse_listings_deduplicates_by_row_id_and_keeps_empty_rows(spark, tmp_path):
    blank_row = make_raw_listing(
        3, title="", price_raw="", address="", mileage="", model_year=""
    )
    rows = [
        make_raw_listing(1),
        make_raw_listing(1, title="same id"),
        {"row_id": 2},
        blank_row,
        make_raw_listing(4) | {"row_id": None},
    ] * 2
    parsed_df = parse_listings(spark, write_tables(tmp_path, bronze_listings=rows))
    assert collect_tuples(
        parsed_df, "row_id", "title", "price", "km_driven", "year", "location"
    ) == [
        (1, "car a", 400_000_000, 50_000, 2020, "Vân Trầm"),
        (3, "", None, 0, None, ""),
        (2, None, None, 0, None, None),
        (None, "car a", 400_000_000, 50_000, 2020, "Vân Trầm"),
    ]


HTML_FRAGMENTS = [
    '<span class="bfe6oav">',
    "<SPAN id='>' class='x bfe6oav'>",
    "<span>",
    "</span>",
    "<p>",
    "</p>",
    "</b>",
]
HTML_FRAGMENTS += [
    "<br>",
    "<i/>",
    "<!-- </span> -->",
    "<script></span></script>",
    "&lt;",
    "&nbsp;",
    " ",
    "1 > 0",
    "đ",
]
