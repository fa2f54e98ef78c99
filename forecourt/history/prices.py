"""Asking price history in crawl order.

Only valid `raw` listings are used, and duplicate rows are counted once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lit,
    struct,
    to_date,
    unix_date,
    when,
)

from forecourt.cleaning.listings import get_valid_listings
from forecourt.functions.dates import week_start
from forecourt.functions.numbers import price_amount
from forecourt.operators.as_of import as_of_join
from forecourt.operators.medians import medians
from forecourt.operators.ordered import (
    OrderedGroups,
    lead_value,
    preceding_max,
    group_sum,
    lag_non_null,
    row_number,
)
from forecourt.operators.picks import last_per_key
from forecourt.operators.sizing import repartition_across_cores
from forecourt.schemas import CRAWL_ORDER, MODEL_KEYS

MIN_WEEKLY_GROUP_SIZE = 3
ROLLING_DAYS = 28
# A KLL sketch of this size has about 0.1% rank error at the median, and is exact for fewer rows than its size.
_SKETCH_SIZE = 2_048


def _group_crawls_by_link(raw: DataFrame, *columns: str) -> OrderedGroups:
    crawls = get_valid_listings(raw).select("link", *CRAWL_ORDER, "price", *columns)
    return OrderedGroups(
        crawls,
        ["link"],
        CRAWL_ORDER,
        distinct=True,
        sample_from=raw.where("link IS NOT NULL"),
    )


def build_price_versions(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each link, with numbered versions and contiguous validity periods."""
    return (
        _group_crawls_by_link(raw)
        .measure(
            old_price=lag_non_null(col("price")),
            crawl_no=row_number(),
            all_crawls=group_sum(lit(1)),
        )
        .where(expr("old_price IS DISTINCT FROM price"))
        .measure(
            version_no=row_number(), next=lead_value(struct("crawled_at", "crawl_no"))
        )
        .rows.selectExpr(
            "link",
            "int(version_no) AS version_no",
            "price",
            "crawled_at AS valid_from",
            "next.crawled_at AS valid_to",
            "coalesce(next.crawl_no, all_crawls + 1) - crawl_no AS crawls",
        )
    )


def summarize_price_cuts_by_model(raw: DataFrame) -> DataFrame:
    """Summarize the frequency and size of price cuts by model. Each link is attributed to its first crawled model."""
    is_cut = col("price") < col("old_price")
    price_changes = (
        _group_crawls_by_link(raw, *MODEL_KEYS)
        .measure(old_price=lag_non_null(col("price")))
        .where(expr("old_price IS DISTINCT FROM price"))
        .measure(
            debut=lag_non_null(when(isnull("old_price"), struct(*MODEL_KEYS))),
            was_cut=preceding_max(is_cut),
        )
        .rows
    )
    return price_changes.groupBy(
        *(coalesce(f"debut.{name}", name).alias(name) for name in MODEL_KEYS)
    ).agg(
        expr("count_if(old_price IS NULL) AS listings"),
        expr("count_if(price < old_price AND was_cut IS NOT TRUE) AS listings_cut"),
        expr("count_if(price < old_price) AS cuts"),
        expr("count_if(price > old_price) AS raises"),
        expr(
            "avg((old_price - price) / old_price) FILTER (WHERE price < old_price) AS mean_cut_share"
        ),
    )


def join_prices_as_of(ads: DataFrame, raw: DataFrame, cars: DataFrame) -> DataFrame:
    """Join each ad that has a link to its latest crawled price as of `seen_at`, falling back to the stored price."""
    crawled_prices = get_valid_listings(raw).select("link", *CRAWL_ORDER, "price")
    known_prices = crawled_prices.unionByName(
        cars.select("link", "price"), allowMissingColumns=True
    )
    ad_prices = ads.where("link IS NOT NULL").select(
        "link", "scan_id", "pos", "seen_at", price_amount("price_raw").alias("ad_price")
    )
    return as_of_join(
        ad_prices, known_prices, ["link"], "seen_at", CRAWL_ORDER, "known"
    ).selectExpr(
        "scan_id",
        "pos",
        "link",
        "ad_price",
        "known.price AS known_price",
        "known.crawled_at AS known_at",
    )


def get_weekly_prices(raw: DataFrame, *attributes: str) -> DataFrame:
    """Return each link's latest price and `attributes` for every week in which it was crawled."""
    week = week_start("crawled_at").alias("week_start")
    crawls = get_valid_listings(raw).select(
        "link", week, *CRAWL_ORDER, "price", *attributes
    )
    return last_per_key(crawls, ["week_start", "link"], CRAWL_ORDER).drop(*CRAWL_ORDER)


def compute_weekly_trend(
    raw: DataFrame, min_group_size: int = MIN_WEEKLY_GROUP_SIZE
) -> DataFrame:
    """Compute the exact weekly median price per model and year, and its ratio to the previous reported median."""
    series_keys = [*MODEL_KEYS, "year"]
    previous = lag(struct("week_start", "median")).over(
        Window.partitionBy(*series_keys).orderBy("week_start")
    )
    return (
        medians(
            get_weekly_prices(raw, *series_keys), [*series_keys, "week_start"], "price"
        )
        .where(col("size") >= min_group_size)
        .withColumn("earlier", previous)
        .selectExpr(
            *series_keys,
            "week_start",
            "size AS listings",
            "median AS median_price",
            "earlier.week_start AS previous_week",
            "median / earlier.median AS price_ratio",
        )
    )


def compute_rolling_medians(
    raw: DataFrame, window_days: int = ROLLING_DAYS
) -> DataFrame:
    """Compute the approximate median price over the trailing `window_days` for each model and crawl date.

    The window runs over pre-aggregated daily KLL sketches, so its size is bounded by the number of days.
    """
    daily_sketches = (
        get_valid_listings(raw)
        .select("row_id", *MODEL_KEYS, to_date("crawled_at").alias("day"), "price")
        .distinct()
        .groupBy(*MODEL_KEYS, "day")
        .agg(
            count("*").alias("crawls"),
            kll_sketch_agg_bigint("price", _SKETCH_SIZE).alias("sketch"),
        )
    )
    rolling_window = (
        Window.partitionBy(*MODEL_KEYS)
        .orderBy(unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    median = kll_sketch_get_quantile_bigint(
        kll_merge_agg_bigint("sketch", _SKETCH_SIZE).over(rolling_window), lit(0.5)
    )
    return repartition_across_cores(daily_sketches, *MODEL_KEYS).select(
        *MODEL_KEYS,
        col("day").alias("crawl_date"),
        F.sum("crawls").over(rolling_window).alias("crawls"),
        median.alias("median_price"),
    )
