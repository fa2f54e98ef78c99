"""Monitor detail page fetches for unusable responses and page layout changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lag,
    to_date,
    when,
)

from forecourt.crawl.pages import DETAIL_FIELDS, detail_fields, was_served
from forecourt.functions.text import has_text
from forecourt.operators.skew import skew_safe_join
from forecourt.workspace import materialize


def find_unusable_fetches(fetches: DataFrame) -> DataFrame:
    """Return fetches that yield no priced listing, with a `reason` and whether a later fetch `recovered` the link."""
    reason = (
        when(col("unanswered"), "no_response")
        .when(expr("http_status IS NULL OR http_status >= 400"), "http_error")
        .when(~has_text(concat_ws("", *DETAIL_FIELDS)), "no_fields")
        .when(~has_text("price_raw"), "no_price")
    )
    parsed = detail_fields(fetches.withColumn("unanswered", col("html").isNull()))
    classified = materialize(
        parsed.select(
            "fetch_id", "link", "fetched_at", "http_status", reason.alias("reason")
        )
    )
    last_usable = (
        classified.where("reason IS NULL")
        .groupBy("link")
        .agg(F.max("fetched_at").alias("usable_at"))
    )
    return (
        skew_safe_join(classified.where("reason IS NOT NULL"), last_usable, ["link"])
        .selectExpr(
            "fetch_id",
            "link",
            "http_status",
            "reason",
            "(usable_at > fetched_at) IS TRUE AS recovered",
        )
        .distinct()
    )


def compute_field_fill_rates(fetches: DataFrame) -> DataFrame:
    """Compute each field's daily fill rate across served pages, along with its rate on the previous fetch date."""
    served_pages = fetches.where(was_served()).select(
        "fetch_id", to_date("fetched_at").alias("fetch_date"), "html"
    )
    daily_counts = (
        detail_fields(served_pages)
        .withColumns({field: has_text(field) for field in DETAIL_FIELDS})
        .distinct()
        .groupBy("fetch_date")
        .agg(
            count("*").alias("pages"),
            *(count_if(field).alias(field) for field in DETAIL_FIELDS)
        )
    )
    return (
        daily_counts.unpivot(
            ["fetch_date", "pages"], list(DETAIL_FIELDS), "field", "filled"
        )
        .selectExpr(
            "fetch_date", "field", "pages", "filled", "filled / pages AS fill_rate"
        )
        .withColumn(
            "previous_rate",
            lag("fill_rate").over(Window.partitionBy("field").orderBy("fetch_date")),
        )
    )
