"""The data lake directory where jobs store their tables and exchange data."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import (
    CAR_SCHEMA,
    CRAWL_STATE_SCHEMA,
    DATE,
    LONG,
    MARKET_KEYS,
    RAW_LISTING_SCHEMA,
    TEXT,
    WIDE_CAR_SCHEMA,
    extend_schema,
    build_schema,
)
from forecourt.sources.commits import CommitFolder
from forecourt.sources.tables import KeyedTable, AppendOnlyTable

# The run that crawled a listing, and whether the link was new in that run.
_LINEAGE_FIELDS = {"run": TEXT, "change_type": TEXT}
_SAVED_PRICE_SCHEMA = extend_schema(CRAWL_STATE_SCHEMA, **_LINEAGE_FIELDS)
_INGESTED_SCHEMA = extend_schema(
    RAW_LISTING_SCHEMA, **_LINEAGE_FIELDS, old_price_raw=TEXT
)
# Track what had landed at processing time: a page count per scan and a hash of the row ids per batch.
_SCAN_SCHEMA = build_schema(scan_id=LONG, day=DATE, pages=LONG)
_BATCH_SCHEMA = build_schema(batch_date=DATE, rows_hash=LONG)
_BASELINE_SCHEMA = build_schema(
    **{name: CAR_SCHEMA[name].dataType for name in MARKET_KEYS},
    median_price=LONG,
    total_cars_in_market=LONG,
)
_REFRESH_SCHEMA = extend_schema(
    _BASELINE_SCHEMA, batch_date=DATE, changed_listings=LONG
)


class NoCleanTableError(RuntimeError):
    """Raised when the clean table that a job requires is missing, for example because the lake path is mistyped."""


class Lake:
    """The tables under `root`, which must be accessible to every executor. Each table is created on first write.

    A new lake can be seeded from an existing clean table (`cars`) and crawl `state`. Neither source is modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        cars: DataFrame | None = None,
        state: DataFrame | None = None,
    ):
        self.spark, self.root = spark, root.rstrip("/")
        self.ingest_log = AppendOnlyTable(
            spark, f"{self.root}/ingest_log", _INGESTED_SCHEMA
        )
        self.landing = CommitFolder(spark, f"{self.root}/landing")
        self.state = KeyedTable(
            spark, f"{self.root}/crawl_state", _SAVED_PRICE_SCHEMA, ["link"], state
        )
        wide_table = KeyedTable(spark, f"{self.root}/cars", WIDE_CAR_SCHEMA, ["link"])
        self.cars = (
            wide_table
            if wide_table.is_readable()
            else KeyedTable(spark, wide_table.path, CAR_SCHEMA, ["link"], cars)
        )
        self.ingested_scans = AppendOnlyTable(
            spark, f"{self.root}/ingested_scans", _SCAN_SCHEMA
        )
        self.consumed_files = AppendOnlyTable(
            spark, f"{self.root}/consumed_files", build_schema(file_id=TEXT)
        )
        self.merged_batches = AppendOnlyTable(
            spark, f"{self.root}/merged_batches", _BATCH_SCHEMA
        )
        self.refreshed_batches = AppendOnlyTable(
            spark, f"{self.root}/refreshed_batches", _BATCH_SCHEMA
        )
        self.baseline = KeyedTable(
            spark, f"{self.root}/market_baseline", _BASELINE_SCHEMA, MARKET_KEYS
        )
        self.refreshes = KeyedTable(
            spark,
            f"{self.root}/baseline_refreshes",
            _REFRESH_SCHEMA,
            ["batch_date", *MARKET_KEYS],
        )

    def require_cars(self) -> None:
        """Raise NoCleanTableError if the clean table is missing."""
        if not self.cars.is_readable():
            raise NoCleanTableError(
                f"There is no clean table in {self.root}; nothing was changed."
            )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the new version of table `name` and return the stored rows."""
        table = AppendOnlyTable(self.spark, f"{self.root}/{name}", df.schema)
        table.replace(df)
        return table.read()

    def replace(self, name: str, df: DataFrame) -> int:
        """Call `save` and return the row count, so that a lake can be used in place of a database."""
        return self.save(name, df).count()

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table, identified by its directory name."""
        for table in vars(self).values():
            if (
                isinstance(table, AppendOnlyTable | KeyedTable)
                and table.path == f"{self.root}/{name}"
            ):
                return table.read()
        return self.spark.read.parquet(self.newest_folder(name))

    def newest_folder(self, name: str) -> str:
        """Return the path to the latest version of a table that is always written as a full snapshot."""
        if not (versions := CommitFolder(self.spark, f"{self.root}/{name}").commits()):
            raise FileNotFoundError(f"There is no table {name} in {self.root}.")
        return versions[-1].path
