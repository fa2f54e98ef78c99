"""Tests for batch job writes, preservation of unaffected data, and failure recovery."""

import csv
import io
import os
import shutil
from collections import Counter
from datetime import date
from unittest.mock import Mock

import pytest

from forecourt.crawl.state import load_state
from forecourt.jobs import backfill, upkeep
from forecourt.jobs.lake import Lake
from forecourt.sources.database import Database
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_car,
    collect_dicts,
    make_input_df,
    make_link,
    format_price,
    make_raw_listing,
    collect_tuples,
)

pytestmark = pytest.mark.concurrent


def make_crawl_state(spark, **prices):
    rows = (
        {"line_no": 0, "link": make_link(name), "price_raw": format_price(price)}
        for name, price in prices.items()
    )
    return load_state(make_input_df(spark, "listing_state", rows))


def make_link_price_pairs(**prices):
    return [(make_link(name), format_price(price)) for name, price in prices.items()]


def land_files(landing_dir, **contents):
    """Write CSV files to `landing_dir` with modification times increasing in argument order."""
    landing_dir.mkdir(exist_ok=True)
    for name, content in contents.items():
        mtime = 1_000_000 + len(list(landing_dir.iterdir()))
        (landing_dir / f"{name}.csv").write_text(content, encoding="utf-8", newline="")
        os.utime(landing_dir / f"{name}.csv", (mtime, mtime))
    return str(landing_dir)


def get_consumed_file_names(lake):
    return [
        name.rsplit("/", 1)[1].split("@")[0]
        for (name,) in collect_tuples(lake.consumed_files.read())
    ]


def test_update_crawl_state_is_idempotent(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), state=make_crawl_state(spark, a=400, b=400))
    upkeep.update_crawl_state(
        lake,
        make_input_df(spark, "bronze_listings", [make_raw_listing(1, link=None)]),
        "idle",
    )
    assert not lake.state.exists()
    bronze_df = make_input_df(
        spark,
        "bronze_listings",
        [
            make_raw_listing(1, "b"),
            make_raw_listing(2, "b", price_raw=None),
            make_raw_listing(3, "c"),
        ],
    )
    for run_id in ("first", "second"):
        prices = dict(
            collect_tuples(
                upkeep.update_crawl_state(lake, bronze_df, run_id), "link", "price_raw"
            )
        )
        assert prices == dict(make_link_price_pairs(a=400, c=400)) | {
            make_link("b"): None
        }


def test_replace_retries_on_duplicate_inserts_and_raises_if_they_persist(
    spark, tmp_path
):
    stored_counts = iter([6, 3, 6, 6])

    class FlakyDatabase(Database):
        def _count(self, spark, table):
            return next(stored_counts)

    database = FlakyDatabase.embedded(spark, f"{tmp_path}/marts")
    assert database.replace("numbers", spark.range(3)) == 3
    with pytest.raises(RuntimeError, match="6 rows instead of 3"):
        database.replace("numbers", spark.range(3))


def test_partitioned_read_splits_mart_into_balanced_ranges(spark, tmp_path):
    database = Database.embedded(spark, f"{tmp_path}/marts")
    skewed_df = spark.range(801).selectExpr(
        "id", "IF(id = 800, NULL, id * id - 50) AS price"
    )
    for _ in range(2):
        database.replace("prices", skewed_df)
    stored_df = database.read(spark, "prices", split_by="price")
    assert_rows_equal(stored_df, collect_dicts(skewed_df))
    rows_per_partition = Counter(
        collect_tuples(stored_df.dropna().selectExpr("spark_partition_id()"))
    )
    assert len(rows_per_partition) == 8 and max(rows_per_partition.values()) <= 110
    index_query = "(SELECT tableid FROM sys.sysconglomerates WHERE conglomeratename LIKE 'PRICES%') own"
    assert database.read(spark, index_query).count() == 1


@pytest.mark.parametrize(
    "prices", [[], [None], [5, 5, None], [1, 9]], ids=["none", "null", "equal", "two"]
)
def test_partitioned_read_returns_all_rows_for_low_cardinality_column(
    spark, tmp_path, prices
):
    database = Database.embedded(spark, f"{tmp_path}/marts")
    prices_df = spark.createDataFrame(
        list(enumerate(prices)), "id bigint, price bigint"
    )
    database.replace("prices", prices_df)
    assert_rows_equal(
        database.read(spark, "prices", split_by="price"), collect_dicts(prices_df)
    )


def test_failed_insert_preserves_existing_mart_and_drops_staging_table(spark, tmp_path):
    database = Database.embedded(spark, f"{tmp_path}/marts")
    short_varchar_db = Database(
        database.url, {"createTableColumnTypes": "name VARCHAR(3)"}
    )
    short_varchar_db.replace("names", spark.sql("SELECT 'old' AS name"))
    with pytest.raises(Exception, match="truncation"):
        short_varchar_db.replace(
            "names", spark.sql("SELECT explode(array('new', 'too long')) AS name")
        )
    assert collect_tuples(database.read(spark, "names")) == [("old",)]
    assert collect_tuples(
        database.read(spark, "sys.systables").where("tabletype = 'T'"), "tablename"
    ) == [("NAMES",)]


def test_refresh_baseline_upserts_only_affected_markets(spark, tmp_path):
    lake = Lake(
        spark,
        str(tmp_path),
        cars=make_input_df(
            spark, "silver_cars", (make_car(n, year=2020 + n % 2) for n in range(10))
        ),
    )
    upkeep.rebuild_baseline(lake)
    lake.baseline.upsert = Mock(wraps=lake.baseline.upsert)
    upkeep.refresh_baseline(
        lake,
        lake.cars.read(),
        make_input_df(spark, "bronze_listings", [make_raw_listing(1)]),
    )
    assert collect_tuples(lake.baseline.upsert.call_args.args[0], "year") == [(2020,)]
    assert collect_tuples(lake.baseline.read(), "year", "total_cars_in_market") == [
        (2020, 6),
        (2021, 5),
    ]
