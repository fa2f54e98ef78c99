"""Buyer segments from k-means clustering on price, year and mileage, instead of fixed budget bands."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    struct,
)

from forecourt.models.plausible import has_plausible_km, has_plausible_year
from forecourt.workspace import materialize

SEGMENT_COUNT = 4

_FEATURES = {"x": "ln(price)", "y": "double(year)", "z": "ln(km_driven)"}
# In standard deviations. Cars in the same grid cell are aggregated into one weighted point when fitting centroids.
_GRID_CELL_SIZE = 0.05

Centroid = list[float]


def assign_segments(cars: DataFrame, n_segments: int = SEGMENT_COUNT) -> DataFrame:
    """Assign a `segment` to each car with a plausible year and mileage, numbered from 1 by ascending mean price."""
    points = _standardise_features(
        cars.where(has_plausible_year() & has_plausible_km())
    )
    if points is None:
        return cars.where("false").select("link", lit(1).alias("segment"))
    centroids = _fit_centroids(points, n_segments)
    while True:
        clusters = _rank_clusters_by_price(points, centroids)
        centroids = [centroids[cluster.centre] for cluster in clusters]
        max_distance, *farthest_point = max(cluster.farthest for cluster in clusters)
        if len(centroids) >= n_segments or max_distance == 0:
            return points.select(
                "link", (_nearest_centroid(centroids)["centre"] + 1).alias("segment")
            )
        # A cluster is empty, so reseed it with the point farthest from its assigned centroid.
        centroids.append(farthest_point)


def _standardise_features(cars: DataFrame) -> DataFrame | None:
    """Scale each feature to zero mean and unit variance. Return None if `cars` is empty."""
    points = cars.selectExpr(
        "link",
        "price",
        *(f"{expr} AS {feature}" for feature, expr in _FEATURES.items()),
    )
    moments = points.select(
        *(array(avg(feature), stddev_pop(feature)) for feature in _FEATURES)
    ).first()
    if moments[0][0] is None:
        return None
    return points.withColumns(
        {
            feature: (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(_FEATURES, moments)
        }
    )


def _fit_centroids(points: DataFrame, n_clusters: int) -> list[Centroid]:
    cells = points.groupBy(
        *(floor(col(feature) / _GRID_CELL_SIZE) for feature in _FEATURES)
    ).agg(array(*map(avg, _FEATURES)).alias("point"), count("*").alias("cars"))
    weighted_points = materialize(cells.select("point", "cars")).select(
        array_to_vector("point").alias("features"), "cars"
    )
    # The block solver fails when there are fewer points than centroids.
    model = KMeans(
        k=n_clusters, weightCol="cars", seed=1, tol=0.01, maxIter=100, solver="row"
    ).fit(weighted_points)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return the nearest centroid's squared `distance` and index (`centre`). Tie-breaking ignores centroid order."""

    def build_candidate_sql(index: int, centroid: Centroid) -> str:
        distance_sql = " + ".join(
            f"pow({feature} - ({coordinate!r}D), 2)"
            for feature, coordinate in zip(_FEATURES, centroid)
        )
        return f"struct({distance_sql} AS distance, {sorted(centroids).index(centroid)} AS tie, {index} AS centre)"

    return array_min(
        array(
            *(
                F.expr(build_candidate_sql(index, centroid))
                for index, centroid in enumerate(centroids)
            )
        )
    )


def _rank_clusters_by_price(points: DataFrame, centroids: list[Centroid]) -> list:
    """Return non-empty clusters by ascending mean price, each with its `farthest` point's distance and coordinates."""
    clusters = (
        points.withColumn("nearest", _nearest_centroid(centroids))
        .groupBy("nearest.centre")
        .agg(
            avg("price").alias("mean_price"),
            F.max(struct("nearest.distance", *_FEATURES)).alias("farthest"),
        )
    )
    return sorted(clusters.collect(), key=lambda cluster: cluster.mean_price)
