"""Small test cases with expected results calculated by hand, independently of the reference SQL."""

from datetime import date
from random import Random
from statistics import median_low

import pytest

from forecourt.plans import history, marts
from tests.support import (
    make_timestamp,
    make_car,
    collect_dicts,
    make_link,
    format_price,
    make_raw_listing,
    collect_tuples,
    write_tables,
)

pytestmark = pytest.mark.concurrent

MILLION = 1_000_000
GREAT = "Great Deal (>15% cheaper)"
FAIR = "Market Price"
OVERPRICED = "Overpriced (>15% more)"


def make_market_cars(*prices: int, **overrides) -> list[dict]:
    return [
        make_car(name, price=price * MILLION, **overrides)
        for name, price in zip("abcdefgh", prices)
    ]


def make_crawled_listing(
    row_id: int, name: str, price: int, day: int = 4, **overrides
) -> dict:
    return make_raw_listing(
        row_id,
        name,
        price_raw=format_price(price),
        batch_date=date(2026, 5, day),
        **overrides,
    )


def test_subtotals_stay_separate_when_brand_and_fuel_type_share_a_value(
    sessions, tmp_path
):
    rng = Random(1)
    brand_fuel_pairs = [
        (brand, fuel) for brand in ("Khác", "Torvana") for fuel in ("Khác", "Xăng")
    ]
    cars = [
        make_car(
            n,
            brand=brand,
            fuel_type=fuel,
            price=rng.randrange(400 * MILLION, 420 * MILLION),
        )
        for n, (brand, fuel) in enumerate(rng.choices(brand_fuel_pairs, k=1_500))
    ]
    rows = collect_dicts(
        marts.market_overview(
            sessions["as_large"], write_tables(tmp_path, silver_cars=cars)
        )
    )
    assert len(rows) == 18
    for row in rows:
        prices = [
            car["price"]
            for car in cars
            if all(row[key] in (None, car[key]) for key in ("brand", "fuel_type"))
        ]
        assert (row["listings"], row["median_price"]) == (
            len(prices),
            median_low(prices),
        )


def test_late_arriving_crawl_splits_price_version_and_counts_as_price_cut(
    spark, tmp_path
):
    rows = [
        make_crawled_listing(1, "a", 400),
        make_crawled_listing(3, "a", 400),
        make_crawled_listing(4, "a", 400, model="Edited"),
        make_crawled_listing(5, "b", 500),
    ]
    rows += [
        make_crawled_listing(9, "a", 300, day=6, crawled_at=make_timestamp(minutes=2))
    ] * 2
    folder = write_tables(tmp_path, bronze_listings=rows)
    assert collect_tuples(history.price_history(spark, folder)) == [
        (
            make_link("a"),
            1,
            400 * MILLION,
            make_timestamp(minutes=1),
            make_timestamp(minutes=2),
            1,
        ),
        (
            make_link("a"),
            2,
            300 * MILLION,
            make_timestamp(minutes=2),
            make_timestamp(minutes=3),
            1,
        ),
        (make_link("a"), 3, 400 * MILLION, make_timestamp(minutes=3), None, 2),
        (make_link("b"), 1, 500 * MILLION, make_timestamp(minutes=5), None, 1),
    ]
    assert collect_tuples(history.price_cuts_by_model(spark, folder)) == [
        ("Torvana", "Ryneon", 2, 1, 1, 1, 0.25)
    ]
