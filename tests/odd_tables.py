"""Small edge-case input tables: hot keys, ties, duplicates, nulls, boundary values and malformed text.

All values, including the corrupted ones, are synthetic test data.
"""

import csv
import io
import unicodedata
from forecourt.schemas import CSV_HEADER, RAW_FIELDS
from tests.support import make_timestamp, make_link

NO_BREAK = "\N{NO-BREAK SPACE}"
MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
PROMOTED = "promoted"
NUM_LINKS = 260

LOCATIONS = [
    "Vân Trầm",
    "Vân Trầm",
    "Yến Lụa",
    "yến lụa",
    unicodedata.normalize("NFD", "Yến Lụa"),
    f"Yến{NO_BREAK}Lụa",
]
MODELS = [("Torvana", "Ryneon")] * 4 + [
    ("Orlund", "NA"),
    ("Orlund", "07"),
    ("TORVANA ", "Ryneon"),
    ("Kesura", ""),
]
PRICES_IN_MILLIONS = [50, 300, 340, 380, 400, 400, 400, 420, 460, 500, 700, 5000]
MALFORMED_VALUES = {
    "link": [
        None,
        "",
        "/relative",
        " https://cars.example/1",
        "HTTP://cars.example/1",
        "http://other.example/1",
    ],
    "title": [
        None,
        "",
        "🔥🔥",
        'mâm 17" \\ "mới",\r\nđẹp\\',
        " a\tb\vc ",
        f"x{NO_BREAK}y 2m²",
        LOCATIONS[4],
        "\r",
        "#",
        '"',
    ],
    "price_raw": [
        None,
        "",
        "Hỏi giá",
        "49.999.999 đ",
        "5.000.000.001 đ",
        "-400.000.000 đ",
        "9" * 25,
        " đ",
        "400,000,000 đ",
        f"400.000.000{NO_BREAK}đ",
        " +400000000 đ\n",
        "400.000.000đ",
        "400.000,000",
    ],
    "address": [None, "", "Quận 1,", "Quận 1,  ", "Vân Trầm", "a,\tVân Trầm"],
    "mileage": [
        None,
        "0",
        "-5",
        "45.000",
        "45000.0",
        "45,000",
        "45000 km",
        "45000 KM",
        "1e5",
        ".5",
        "7.",
        " 9\t",
        "9223372036854775807",
        "9223372036854775808",
        "٤٥",
        "1.234.567km",
    ],
    "model_year": [None, "2015.0", "2015-2017", "201", "2028", "2147483648"],
    "brand": [None, ""],
    "model": [None],
    "gearbox": [None, "", "Số sàn"],
    "fuel": [None, "Dầu"],
}


def render_csv(records: list[dict], bom: str = MARK) -> str:
    """Render records as a CSV batch in the crawler's output format."""
    buffer = io.StringIO()
    rows = ([record.get(field) for field in RAW_FIELDS] for record in records)
    csv.writer(buffer, lineterminator="\n").writerows([CSV_HEADER.values(), *rows])
    return bom + buffer.getvalue()


def render_result_page(ads: list[tuple]) -> str:
    """Render an HTML search results page with one ad per (name, price text) pair."""
    items = (
        f"<li><a class='card c15fd2pn' {'' if name is None else f'href=/{name}'}><h3>a &lt; b</h3>"
        + (
            ""
            if price is None
            else f'<span class="bfe6oav-old">1 đ</span><SPAN CLASS="bfe6oav"> {price}</SPAN>'
        )
        + "</a></li>"
        for name, price in ads
    )
    return f'<html><!-- <a class="c15fd2pn" href="/old"></a> --><ul>{"".join(items)}</ul></html>'
