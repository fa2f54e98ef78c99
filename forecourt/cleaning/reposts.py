"""Detect duplicate listings of the same car posted under different links."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, when, xxhash64

from forecourt.functions.records import fingerprint
from forecourt.functions.text import has_text
from forecourt.operators.components import connected_components
from forecourt.operators.ordered import OrderedGroups, preceding_min
from forecourt.operators.skew import skew_safe_join
from forecourt.schemas import MARKET_KEYS
from forecourt.workspace import materialize

# Two listings match if they agree on all BLOCKING_KEYS and on any two MATCH_COLUMNS.
BLOCKING_KEYS = (*MARKET_KEYS, "location")
MATCH_COLUMNS = ("title", "km_driven", "price")


def _build_match_edges(cars: DataFrame) -> DataFrame:
    """Connect each listing to the minimum link with the same match key, so n matching listings need n - 1 edges."""
    match_keys = (
        when(
            has_text("title") if "title" in pair else lit(True),
            fingerprint(lit(pair_index), *BLOCKING_KEYS, *pair),
        )
        for pair_index, pair in enumerate(combinations(MATCH_COLUMNS, 2))
    )
    keyed_links = cars.select(
        "link", xxhash64(*BLOCKING_KEYS).alias("block"), inline(array(*match_keys))
    ).where("high IS NOT NULL")
    with_roots = (
        OrderedGroups(keyed_links, ["high", "low"], ["link"])
        .measure(root=preceding_min(col("link")))
        .rows
    )
    return with_roots.where("root IS NOT NULL").selectExpr(
        "block", "link AS node", "root"
    )


def cluster_reposts(cars: DataFrame) -> DataFrame:
    """Cluster listings by transitive matches and return each link with its cluster's minimum link and size."""
    reposts = materialize(connected_components(_build_match_edges(cars)))
    sizes = reposts.groupBy("root").agg(expr("count(*) + 1 AS size"))
    members = skew_safe_join(reposts, sizes, ["root"], "inner").unionByName(
        sizes.withColumn("node", col("root"))
    )
    return (
        cars.selectExpr("link AS node")
        .join(members, "node", "left")
        .selectExpr(
            "node AS link",
            "coalesce(root, node) AS cluster_link",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def drop_reposts(cars: DataFrame) -> DataFrame:
    """Deduplicate reposts, keeping the listing with the minimum link in each cluster."""
    return cars.join(
        connected_components(_build_match_edges(cars)).selectExpr("node AS link"),
        "link",
        "left_anti",
    )
