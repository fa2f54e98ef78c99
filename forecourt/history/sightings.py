"""Listing availability and time on market, derived from scans of the search result pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    pmod,
    product,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from forecourt.functions.dates import days
from forecourt.operators.counts import count_distinct_by_group
from forecourt.schemas import AD_KEYS

# A listing absent from all scans for longer than this is considered delisted.
GONE_AFTER_DAYS = 14
# A link that accounts for at least 1/N of a day's sightings is considered promoted.
PROMOTED_ONE_IN = 100
_BUCKETS_PER_PROMOTED_AD = 5
# 2^16 HyperLogLog registers give a relative error of about 0.4%.
_SKETCH_BITS = 16


def _is_gone(last_seen_column: str, ads: DataFrame, gone_after_days: int) -> Column:
    return col(last_seen_column) < ads.agg(F.max("seen_at")).scalar() - days(
        gone_after_days
    )


def with_availability(
    cars: DataFrame, ads: DataFrame, gone_after_days: int = GONE_AFTER_DAYS
) -> DataFrame:
    """Add `availability` (active, gone or never_seen), `last_seen_at` and a `scans` count to every row of `cars`."""
    sightings = (
        ads.where("link IS NOT NULL")
        .groupBy("link")
        .agg(
            F.max("seen_at").alias("last_seen_at"),
            count_distinct("scan_id").alias("scans"),
        )
    )
    availability = (
        when(col("last_seen_at").isNull(), "never_seen")
        .when(_is_gone("last_seen_at", ads, gone_after_days), "gone")
        .otherwise("active")
    )
    return cars.join(sightings, "link", "left").select(
        *cars.columns,
        availability.alias("availability"),
        "last_seen_at",
        expr("coalesce(scans, 0) AS scans")
    )


def estimate_survival_by_label(
    deals: DataFrame, ads: DataFrame, gone_after_days: int = GONE_AFTER_DAYS
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve over days listed for each deal label.

    Active listings are right-censored: they count as at risk for their observed duration, but not as ended.
    """
    lifetimes = (
        ads.groupBy("link")
        .agg(
            F.min("seen_at").alias("first_seen_at"),
            F.max("seen_at").alias("last_seen_at"),
        )
        .withColumn(
            "days_listed", datediff(to_date("last_seen_at"), to_date("first_seen_at"))
        )
        .withColumn("has_ended", _is_gone("last_seen_at", ads, gone_after_days))
    )
    duration_counts = (
        lifetimes.join(deals.select("link", "deal_label"), "link")
        .groupBy("deal_label", "days_listed")
        .agg(count("*").alias("links"), count_if("has_ended").alias("ended"))
    )
    label_window = Window.partitionBy("deal_label")
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("links").over(label_window.orderBy(desc("days_listed")))
        )
        .withColumn(
            "survival",
            product(expr("1 - ended / at_risk")).over(
                label_window.orderBy("days_listed")
            ),
        )
        .select("deal_label", "days_listed", "at_risk", "ended", "survival")
    )


def _get_linked_ads_with_date(ads: DataFrame) -> DataFrame:
    return ads.where("link IS NOT NULL").withColumn("seen_date", to_date("seen_at"))


def estimate_active_listings(ads: DataFrame) -> DataFrame:
    """Estimate the daily, trailing seven-day and cumulative distinct link counts for each day.

    The windows run over one HyperLogLog sketch per day, built without shuffling the ad rows.
    """
    sketch = hll_sketch_agg(xxhash64("link"), _SKETCH_BITS)
    daily_sketches = (
        _get_linked_ads_with_date(ads).groupBy("seen_date").agg(sketch.alias("sketch"))
    )
    date_window = Window.orderBy(unix_date("seen_date"))

    def estimate_distinct_since(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(start_offset, 0))
        )

    return daily_sketches.select(
        "seen_date",
        hll_sketch_estimate("sketch").alias("links_day"),
        estimate_distinct_since(-6).alias("links_week"),
        estimate_distinct_since(Window.unboundedPreceding).alias("links_to_date"),
    )


def find_promoted_ads(ads: DataFrame, one_in_n: int = PROMOTED_ONE_IN) -> DataFrame:
    """Find links that account for at least 1/`one_in_n` of a day's sightings, with exact counts.

    Links are first hashed into a few buckets per day. A bucket's row count is an upper bound on the sightings of any
    link in it, so only links in buckets that reach the threshold are counted, and most ads are never shuffled.
    """
    bucketed_ads = _get_linked_ads_with_date(ads).withColumn(
        "slot", pmod(xxhash64("link"), _BUCKETS_PER_PROMOTED_AD * one_in_n)
    )
    # Both broadcasts are bounded in size by the number of days and buckets.
    daily_totals = broadcast(
        count_distinct_by_group(bucketed_ads, ["seen_date"], AD_KEYS).withColumnRenamed(
            "count", "on_that_day"
        )
    )

    def filter_frequent(counts: DataFrame) -> DataFrame:
        return counts.join(daily_totals, "seen_date").where(
            col("count") * one_in_n >= col("on_that_day")
        )

    frequent_buckets = filter_frequent(
        bucketed_ads.groupBy("seen_date", "slot").count()
    )
    candidates = bucketed_ads.join(
        broadcast(frequent_buckets), ["seen_date", "slot"], "left_semi"
    )
    promoted = filter_frequent(
        count_distinct_by_group(candidates, ["seen_date", "link"], AD_KEYS)
    )
    return promoted.selectExpr("seen_date", "link", "count AS sightings")
