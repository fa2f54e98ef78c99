"""Tests for the ML models, evaluated on held-out rows."""

import math
from datetime import timedelta
from statistics import median, median_low

import numpy as np
import pytest
from pyspark.sql.functions import percentile_approx

from forecourt.cleaning.listings import get_valid_listings
from forecourt.models import location_levels, segments, titles, valuation
from forecourt.plans import models
from tests import brute_force
from tests.brute_force import group_rows, sort_rows
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_car,
    collect_dicts,
    parametrize_sizes,
    make_input_df,
    make_link,
    make_raw_listing,
    read_table,
    run_reference_sql,
    collect_tuples,
    write_tables,
)

pytestmark = pytest.mark.concurrent


@pytest.fixture(scope="module")
def cars(sample_folder):
    return {row["link"]: row for row in read_table(sample_folder, "silver_cars")}


@pytest.fixture(scope="module")
def new_cars(sample_folder, cars):
    """Map each link missing from `silver_cars` to its valid crawls, oldest first."""
    crawls = sort_rows(
        run_reference_sql("valid_rows", sample_folder), "crawled_at", "row_id"
    )
    return {
        link: rows
        for (link,), rows in group_rows(crawls, "link").items()
        if link not in cars
    }


def test_fair_prices_beat_per_model_median_baseline(
    spark, sample_folder, cars, new_cars
):
    predictions = collect_dicts(models.fair_price_model(spark, sample_folder))
    assert sorted((row["link"], row["price"]) for row in predictions) == sorted(
        (link, rows[0]["price"]) for link, rows in new_cars.items()
    )
    by_model = group_rows(cars.values(), "brand", "model")
    medians = {
        model: median_low(row["price"] for row in rows)
        for model, rows in by_model.items()
    }
    global_median = median_low(row["price"] for row in cars.values())
    first_crawls = [rows[0] for rows in new_cars.values()]
    baseline_error = median(
        abs(medians.get((row["brand"], row["model"]), global_median) / row["price"] - 1)
        for row in first_crawls
    )
    assert (
        median(abs(row["fair_price"] / row["price"] - 1) for row in predictions)
        <= 0.7 * baseline_error
    )


@pytest.mark.parametrize("stored", [0, 1, 30])
def test_fair_price_is_always_finite_and_independent_of_asking_price(spark, stored):
    cars_df = make_input_df(
        spark,
        "silver_cars",
        (
            make_car(n, year=2010 + n % 9, price=(200 + n) * 10**6)
            for n in range(stored)
        ),
    )
    raw_listings = [
        make_raw_listing(1, "cheap", price_raw="50.000.000 đ"),
        make_raw_listing(2, "dear", price_raw="5.000.000.000 đ"),
        make_raw_listing(
            3, "unseen", brand="", model="never seen", address="Nowhere", fuel="?"
        ),
        make_raw_listing(
            4, "ancient", model_year=str(-(2**31)), mileage=str(2**63 - 1)
        ),
        make_raw_listing(5, "future", model_year=str(2**31 - 1), mileage="1"),
    ]
    predictions_df = valuation.estimate_fair_prices(
        get_valid_listings(make_input_df(spark, "bronze_listings", raw_listings)),
        cars_df,
    )
    fair_prices = dict(collect_tuples(predictions_df, "link", "fair_price"))
    assert len(fair_prices) == len(raw_listings)
    assert all(0 < price < math.inf for price in fair_prices.values())
    assert fair_prices[make_link("cheap")] == fair_prices[make_link("dear")]


def test_mileage_estimates_beat_global_median_baseline(spark, sample_folder, cars):
    estimates = collect_dicts(models.mileage_estimate(spark, sample_folder))
    parsed_by_id = {
        row["row_id"]: row for row in run_reference_sql("typed_rows", sample_folder)
    }
    rejects = run_reference_sql("reject_quarantine", sample_folder)
    unrecoverable_ids = {
        row["row_id"] for row in rejects if row["failed_rules"] != "km_not_positive"
    }
    assert sorted(row["row_id"] for row in estimates) == sorted(
        parsed_by_id.keys() - unrecoverable_ids
    )
    assert all(
        (row["stated_km"] or 0) == max(parsed_by_id[row["row_id"]]["km_driven"], 0)
        for row in estimates
    )
    assert all(0 < row["estimated_km"] < math.inf for row in estimates)

    holdout_rows = [
        row
        for row in estimates
        if row["stated_km"] and parsed_by_id[row["row_id"]]["link"] not in cars
    ]
    global_median = median_low(row["km_driven"] for row in cars.values())
    baseline_error = median(
        abs(math.log(global_median / row["stated_km"])) for row in holdout_rows
    )
    assert (
        median(
            abs(math.log(row["estimated_km"] / row["stated_km"]))
            for row in holdout_rows
        )
        <= 0.8 * baseline_error
    )


def test_title_classifier_predicts_stated_model_for_most_unseen_cars(
    spark, sample_folder, cars
):
    predictions = {
        row_id: tuple(model)
        for row_id, *model in collect_tuples(
            models.model_from_title(spark, sample_folder)
        )
    }
    titled_rows = [
        row for row in run_reference_sql("typed_rows", sample_folder) if row["title"]
    ]
    assert predictions.keys() == {row["row_id"] for row in titled_rows}
    assert (
        set(predictions.values()) <= group_rows(cars.values(), "brand", "model").keys()
    )
    holdout_rows = [
        row
        for row in titled_rows
        if row["brand"] and row["model"] and row["link"] and row["link"] not in cars
    ]
    assert (
        np.mean(
            [
                predictions[row["row_id"]] == (row["brand"], row["model"])
                for row in holdout_rows
            ]
        )
        >= 0.85
    )


@parametrize_sizes
def test_title_classifier_ignores_case_and_falls_back_to_most_common_model(
    sessions, size
):
    spark = sessions[size]
    train_rows = [make_car(n, title="Bán Torvana Ryneon") for n in range(9)]
    train_rows += [
        make_car(n, title="Bán Orlund Mirux", brand="Orlund", model="Mirux")
        for n in range(10, 15)
    ]
    texts = ["★ MIRUX!", "bán orlund", "unknown words", "🔥", None]
    listings_df = make_input_df(
        spark,
        "bronze_listings",
        [make_raw_listing(row_id, title=text) for row_id, text in enumerate(texts)] * 2,
    )
    assert collect_tuples(
        titles.predict_models_from_titles(
            listings_df, make_input_df(spark, "silver_cars", train_rows)
        )
    ) == [
        (0, "Orlund", "Mirux"),
        (1, "Orlund", "Mirux"),
        (2, "Torvana", "Ryneon"),
    ]


def _get_train_cutoff(folder):
    return max(
        row["crawled_at"] for row in read_table(folder, "bronze_listings")
    ) - timedelta(days=28)


def test_price_cut_forecast_ranks_discounted_cars_higher(
    spark, sample_folder, new_cars
):
    forecast = collect_dicts(models.price_cut_forecast(spark, sample_folder))
    cutoff = _get_train_cutoff(sample_folder)
    horizon = timedelta(days=14)
    assert sorted((row["link"], row["first_price"]) for row in forecast) == sorted(
        (link, rows[0]["price"])
        for link, rows in new_cars.items()
        if rows[0]["crawled_at"] > cutoff
    )
    scores_by_label = {True: [], False: []}
    for row in forecast:
        assert 0 <= row["cut_probability"] <= 1
        first_crawl, *later_crawls = new_cars[row["link"]]
        within_horizon = (
            crawl
            for crawl in later_crawls
            if timedelta(0) < crawl["crawled_at"] - first_crawl["crawled_at"] <= horizon
        )
        if first_crawl["crawled_at"] <= cutoff + horizon:
            scores_by_label[
                any(crawl["price"] < first_crawl["price"] for crawl in within_horizon)
            ].append(row["cut_probability"])
    assert (
        np.sign(np.subtract.outer(scores_by_label[True], scores_by_label[False])).mean()
        + 1
    ) / 2 >= 0.58


def test_price_cut_probability_defaults_to_half_without_training_data(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        bronze_listings=[make_raw_listing(1, crawled_at=make_timestamp(days=1))],
        silver_cars=[make_car("old")],
    )
    assert collect_tuples(
        models.price_cut_forecast(spark, folder), "cut_probability"
    ) == [(0.5,)]


def test_segments_are_compact_stable_and_ordered_by_price(spark, sample_folder, cars):
    segment_by_link = dict(
        collect_tuples(models.learned_segments(spark, sample_folder))
    )
    plausible_cars = [
        row
        for row in cars.values()
        if 1980 <= row["year"] <= 2026 and 10**3 <= row["km_driven"] <= 10**6
    ]
    assert segment_by_link.keys() == {row["link"] for row in plausible_cars}

    labels = np.array([segment_by_link[row["link"]] - 1 for row in plausible_cars])
    prices = np.array([row["price"] for row in plausible_cars])
    assert np.all(
        np.diff([prices[labels == segment].mean() for segment in range(4)]) > 0
    )
    features = np.array(
        [
            [math.log(row["price"]), row["year"], math.log(row["km_driven"])]
            for row in plausible_cars
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = np.array(
        [
            ((features - features[labels == segment].mean(axis=0)) ** 2).sum(axis=1)
            for segment in range(4)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.97
    assert np.choose(labels, distances).sum() <= 0.45 * (features**2).sum()


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        ([400], [1]),
        ([400] * 3, [1] * 3),
        ([500, 400, 500], [2, 1, 2]),
        ([400, 401, 402, 5000, 400], [1, 2, 3, 4, 1]),
    ],
)
def test_small_input_gets_one_segment_per_distinct_car(spark, prices, expected):
    cars_df = make_input_df(
        spark,
        "silver_cars",
        (make_car(n, price=price * 10**6) for n, price in enumerate(prices)),
    )
    assert [
        segment for _, segment in collect_tuples(segments.assign_segments(cars_df))
    ] == expected


def test_iterative_location_levels_match_direct_solution(spark, tmp_path):
    rows = [
        make_car(
            n,
            location="ABCAB"[n % 5],
            year=2015 + n % 4,
            price=(300 + n * n % 97) * 10**6,
        )
        for n in range(40)
    ]
    levels_df = location_levels.fit_location_levels(
        make_input_df(spark, "silver_cars", rows), most_dense=1
    )
    assert_rows_equal(
        levels_df,
        brute_force.location_price_levels(write_tables(tmp_path, silver_cars=rows)),
    )


def test_iterative_solver_raises_on_non_convergence(spark):
    rows = [
        make_car(
            n,
            location="ABCAB"[n % 5],
            year=2015 + n % 4,
            price=(300 + n * n % 97) * 10**6,
        )
        for n in range(40)
    ]
    with pytest.raises(location_levels.NoConvergenceError):
        location_levels.fit_location_levels(
            make_input_df(spark, "silver_cars", rows), most_dense=1, most_steps=1
        )


def test_hundreds_of_locations_use_direct_solver(spark):
    rows = [
        make_car(n, location=f"L{n % 674}", price=(400 + n % 674) * 10**6)
        for n in range(2 * 674)
    ]
    levels_df = location_levels.fit_location_levels(
        make_input_df(spark, "silver_cars", rows), most_steps=0
    )
    levels = dict(collect_tuples(levels_df, "location", "price_level"))
    # With two listings per location, a regularization penalty of 1 shrinks each effect to 2/3 of its size.
    assert levels["L400"] / levels["L0"] == pytest.approx(2 ** (2 / 3))


def test_fits_separate_price_factors_for_thousands_of_car_models(spark):
    cars = spark.range(66_000).selectExpr(
        "id",
        "string(id % 6000 % 40) AS brand",
        "string(id % 6000) AS model",
        "2012 + pmod(hash(id), 14) AS year",
        "(2027 - year) * 12000 AS km_driven",
        "pmod(hash(id, 1), 100) / 1e3 AS noise",
        "bigint(4e8 * exp(pmod(hash(model), 200) / 100 - 0.08 * (2026 - year) + noise)) AS price",
        *(
            f"'same' AS {column}"
            for column in ("location", "transmission", "fuel_type")
        ),
    )
    train_df = cars.where("id < 60000")
    holdout_df = cars.where("id >= 60000")
    medians = dict(
        collect_tuples(train_df.groupBy("model").agg(percentile_approx("price", 0.5)))
    )
    predictions = collect_tuples(
        valuation.fit_price_model(train_df).predict(holdout_df, "fair"),
        "model",
        "price",
        "fair",
    )
    baseline_error = median(
        abs(medians[model] / price - 1) for model, price, _ in predictions
    )
    assert (
        median(abs(fair_price / price - 1) for _, price, fair_price in predictions)
        <= 0.3 * baseline_error
    )
