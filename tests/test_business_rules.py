"""Boundary tests for the business rules, with hand-computed expected values."""

import pytest

from forecourt.cleaning.listings import get_valid_listings
from forecourt.cleaning.repairs import normalize_numbers
from tests.support import make_input_df, make_raw_listing, collect_tuples

pytestmark = pytest.mark.concurrent

MILLION = 1_000_000


def test_price_bounds_are_inclusive(spark):
    prices = [49_999_999, 50_000_000, 5_000_000_000, 5_000_000_001]
    bronze_df = make_input_df(
        spark,
        "bronze_listings",
        (make_raw_listing(0, price_raw=str(price)) for price in prices),
    )
    assert collect_tuples(get_valid_listings(bronze_df), "price") == [
        (50_000_000,),
        (5_000_000_000,),
    ]


def test_thousands_separators_are_misparsed_unless_normalized(spark):
    rows = [
        make_raw_listing(1, mileage="45.000"),
        make_raw_listing(2, mileage="45000.0", price_raw="400,000,000đ"),
    ]
    bronze_df = make_input_df(spark, "bronze_listings", rows)
    assert collect_tuples(get_valid_listings(bronze_df), "price", "km_driven") == [
        (400 * MILLION, 45)
    ]
    assert (
        collect_tuples(
            get_valid_listings(normalize_numbers(bronze_df)), "price", "km_driven"
        )
        == [(400 * MILLION, 45_000)] * 2
    )
