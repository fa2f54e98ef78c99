"""Dashboard aggregates with subtotals. A null dimension in the output means "all"."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    percentile_approx,
    struct,
)

from forecourt.operators.medians import (
    SKETCH_ACCURACY,
    value_band,
    compute_medians_by_bands,
)
from forecourt.schemas import MODEL_KEYS

DIMENSIONS = ("location", "brand", "fuel_type")
PRICE_BANDS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def build_market_overview(cars: DataFrame) -> DataFrame:
    """Compute counts, exact price statistics and mean mileage over a cube of province, brand and fuel type.

    Listings are pre-aggregated, so only the aggregates are expanded into the eight grouping sets.
    """
    totals = (
        cars.groupBy(*DIMENSIONS, struct(*MODEL_KEYS).alias("named_model"))
        .agg(
            count("*").alias("cars"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.sum(col("km_driven").cast("decimal(28, 0)")).alias("km"),
        )
        .cube(*DIMENSIONS)
        .agg(
            count_distinct("named_model").alias("models"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            expr("double(sum(km)) / sum(cars) AS mean_km"),
        )
    )
    band_counts, price_counts = (
        _expand_grouping_sets(cars.groupBy(*DIMENSIONS, key).count())
        for key in (value_band("price"), "price")
    )
    medians = compute_medians_by_bands(band_counts, price_counts, DIMENSIONS, "price")
    # Nulls inside a struct compare equal, so a struct join key also matches the subtotal rows.
    join_key = struct(*DIMENSIONS).alias("cell")
    joined = totals.select("*", join_key).join(
        medians.select(join_key, "size", "median"), "cell"
    )
    return joined.selectExpr(
        *DIMENSIONS,
        "size AS listings",
        "models",
        "min_price",
        "median AS median_price",
        "max_price",
        "mean_km",
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row once per grouping set, setting the dimensions outside that set to null."""
    grouping_sets = product(*((name, f"string(NULL) AS {name}") for name in DIMENSIONS))
    structs_sql = ", ".join(f"struct({', '.join(fields)})" for fields in grouping_sets)
    return df.selectExpr(
        f"inline(array({structs_sql}))", *(c for c in df.columns if c not in DIMENSIONS)
    )


def compute_price_bands(cars: DataFrame) -> DataFrame:
    """Compute approximate price quantiles per model, per brand and overall, using mergeable sketches."""
    quantiles = percentile_approx("price", list(PRICE_BANDS.values()), SKETCH_ACCURACY)
    rollup = cars.rollup(*MODEL_KEYS).agg(
        count("*").alias("listings"), quantiles.alias("bands")
    )
    return rollup.selectExpr(
        *MODEL_KEYS,
        "listings",
        *(f"bands[{i}] AS {name}" for i, name in enumerate(PRICE_BANDS)),
    )
