"""Crawl state, which tracks the latest raw price seen for each link."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, max_by

from forecourt.functions.numbers import price_amount
from forecourt.operators.picks import last_per_key


def load_state(lines: DataFrame) -> DataFrame:
    """Return one row per link with its last saved `price_raw`, even if null, and its `saved_lines` count."""
    return lines.groupBy("link").agg(
        max_by("price_raw", "line_no").alias("price_raw"),
        count("*").alias("saved_lines"),
    )


def get_state_updates(raw_listings: DataFrame) -> DataFrame:
    """Return the latest raw price for each link across crawled batches, whether or not it is valid."""
    updates = raw_listings.where("link IS NOT NULL").select(
        "link", "batch_date", "row_id", "price_raw"
    )
    return last_per_key(updates, ["link"], ["batch_date", "row_id"]).select(
        "link", "price_raw"
    )


def find_state_drift(state: DataFrame, cars: DataFrame) -> DataFrame:
    """Find links where the crawl state and clean table disagree, such as lost updates and unmerged listings."""
    state_prices = state.select(
        "link",
        price_amount("price_raw").alias("state_price"),
        lit(True).alias("in_state"),
    )
    drift_type = expr("""CASE WHEN in_state IS NULL THEN 'not_in_state'
                WHEN silver_price IS NULL THEN 'not_in_silver'
                WHEN state_price IS NULL THEN 'unreadable_price'
                WHEN state_price != silver_price THEN 'price_differs' END""")
    return (
        state_prices.join(
            cars.selectExpr("link", "price AS silver_price"), "link", "full"
        )
        .select("link", drift_type.alias("problem"), "state_price", "silver_price")
        .where("problem IS NOT NULL")
    )
