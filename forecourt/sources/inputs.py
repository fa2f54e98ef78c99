"""Readers for the input tables, each stored in the input folder as a Parquet file or folder named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import (
    CAR_SCHEMA,
    CRAWL_STATE_SCHEMA,
    DATE,
    INT,
    LONG,
    RAW_LISTING_SCHEMA,
    TEXT,
    TIME,
    extend_schema,
    build_schema,
)
from forecourt.sources import storage
from forecourt.sources.literals import no_rows

SCHEMAS = {
    "listing_pages": build_schema(
        scan_id=LONG, page_num=INT, fetched_at=TIME, http_status=INT, html=TEXT
    ),
    "detail_pages": build_schema(
        fetch_id=LONG, link=TEXT, fetched_at=TIME, http_status=INT, html=TEXT
    ),
    "scanned_ads": build_schema(
        scan_id=LONG, pos=LONG, seen_at=TIME, link=TEXT, price_raw=TEXT
    ),
    "listing_state": extend_schema(CRAWL_STATE_SCHEMA, line_no=LONG),
    "bronze_files": build_schema(
        file_id=LONG, file_name=TEXT, landed_at=TIME, content=TEXT
    ),
    "bronze_listings": extend_schema(
        RAW_LISTING_SCHEMA, row_id=LONG, batch_date=DATE, crawled_at=TIME
    ),
    "silver_cars": CAR_SCHEMA,
}
# Split a large backlog into several micro-batches to limit the work lost if the query stops.
_MICRO_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": 1 << 40}


@dataclass(frozen=True)
class Inputs:
    """Reads the tables in `folder` with their declared schemas. Columns missing from a file are read as null."""

    spark: SparkSession
    folder: str
    files_per_slice: int | None = None

    def read(self, table: str) -> DataFrame:
        """Read `table` as a batch. Only the crawl state may be missing: it is empty before the first crawl."""
        path = f"{self.folder}/{table}.parquet"
        if table == "listing_state" and not storage.exists(self.spark, path):
            return no_rows(self.spark, SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)

    def stream(self, table: str) -> DataFrame:
        """Read `table` as a stream that picks up new files as they arrive."""
        limit_options = (
            {"maxFilesPerTrigger": self.files_per_slice}
            if self.files_per_slice
            else _MICRO_BATCH_LIMIT_OPTIONS
        )
        reader = self.spark.readStream.schema(SCHEMAS[table]).options(**limit_options)
        # Use a glob because the file source otherwise requires a folder, and a table may be a single file.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
