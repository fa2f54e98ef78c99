"""Forecast which new listings will get a price cut soon. Overpriced listings are cut more often."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, exp, lit, log, var_pop, when

from forecourt.functions.dates import days
from forecourt.models.valuation import fit_price_model, get_new_listings
from forecourt.operators.skew import skew_safe_join
from forecourt.workspace import materialize, materialize_if_large

HORIZON_DAYS = 14
HOLDOUT_DAYS = 28
# An absolute log price ratio above this indicates a deposit or a typo rather than a real asking price.
_MAX_MARKUP = 0.6
# Fair prices are only accurate to about 5%, so any lower markup variance is due to chance.
_MIN_VARIANCE = 0.05**2


def holdout_cutoff(raw: DataFrame) -> Column:
    """Return the timestamp HOLDOUT_DAYS before the last crawl, for backtesting forecasts against actual outcomes."""
    return raw.agg(F.max("crawled_at")).scalar() - days(HOLDOUT_DAYS)


def forecast_price_cuts(
    listings: DataFrame, cars: DataFrame, cutoff: Column
) -> DataFrame:
    """Predict the probability of a price cut within HORIZON_DAYS for each car first listed after `cutoff`.

    To avoid data leakage, training uses only new listings whose horizon had ended by `cutoff`.
    """
    listings = materialize_if_large(listings.drop("title"))
    with_fair_price = fit_price_model(cars).predict(
        get_new_listings(listings, cars), "fair_price"
    )
    markup = log(col("price") / col("fair_price"))
    new_listings = materialize(
        with_fair_price.select(
            "link",
            col("crawled_at").alias("listed_at"),
            col("price").alias("first_price"),
            when(F.abs(markup) <= _MAX_MARKUP, markup).otherwise(0.0).alias("markup"),
            (col("crawled_at") + days(HORIZON_DAYS) <= cutoff).alias("is_example"),
            (col("crawled_at") > cutoff).alias("is_open"),
        )
    )
    cut_probability = _fit_cut_probability(
        _label_examples(new_listings.where("is_example"), listings)
    )
    return new_listings.where("is_open").select(
        "link", "first_price", cut_probability.alias("cut_probability")
    )


def _label_examples(examples: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each example's `markup` and a `was_cut` label for whether its price was cut within the horizon."""
    is_cut = (col("price") < col("first_price")) & (
        col("crawled_at") > col("listed_at")
    )
    return (
        skew_safe_join(
            listings.select("link", "crawled_at", "price"), examples, ["link"], "inner"
        )
        .where(col("crawled_at") <= col("listed_at") + days(HORIZON_DAYS))
        .groupBy("link", "markup")
        .agg(bool_or(is_cut).alias("was_cut"))
    )


def _fit_cut_probability(outcomes: DataFrame) -> Column:
    """Fit a logistic function of the markup in one pass, using linear discriminant analysis."""
    moments = (
        count("*").alias("cars"),
        avg("markup").alias("mean"),
        var_pop("markup").alias("variance"),
    )
    class_stats = {
        row.was_cut: row for row in outcomes.groupBy("was_cut").agg(*moments).collect()
    }
    cut = class_stats.get(True)
    not_cut = class_stats.get(False)
    # Add-one smoothing of the class counts keeps the log odds finite.
    log_odds = lit(
        math.log1p(cut.cars if cut else 0) - math.log1p(not_cut.cars if not_cut else 0)
    )
    if cut and not_cut:
        pooled_variance = (
            cut.cars * cut.variance + not_cut.cars * not_cut.variance
        ) / (cut.cars + not_cut.cars)
        slope = (cut.mean - not_cut.mean) / max(pooled_variance, _MIN_VARIANCE)
        log_odds += slope * (col("markup") - (cut.mean + not_cut.mean) / 2)
    return 1 / (1 + exp(-log_odds))
