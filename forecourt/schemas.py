"""Schemas for listing data, and the key columns that define a market."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
# Timestamps are UTC and stored without a time zone, so results do not depend on the session time zone.
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return `schema` with the given columns appended."""
    return StructType([*schema, *build_schema(**columns)])


# Maps the 14 string fields of a raw listing to their Vietnamese header names in a CSV batch.
CSV_HEADER = {
    "link": "Link",
    "title": "Tên",
    "price_raw": "Giá",
    "address": "Địa chỉ",
    "mileage": "Số KM đã đi",
    "origin": "Xuất xứ",
    "car_condition": "Tình trạng",
    "brand": "Hãng",
    "model": "Dòng xe",
    "model_year": "Năm sản xuất",
    "gearbox": "Hộp số",
    "fuel": "Nhiên liệu",
    "body_type": "Kiểu dáng",
    "seats": "Số chỗ",
}
RAW_FIELDS = tuple(CSV_HEADER)
RAW_LISTING_SCHEMA = build_schema(**dict.fromkeys(RAW_FIELDS, TEXT))

CAR_SCHEMA = build_schema(
    link=TEXT,
    title=TEXT,
    price=LONG,
    km_driven=LONG,
    brand=TEXT,
    model=TEXT,
    year=INT,
    location=TEXT,
    transmission=TEXT,
    fuel_type=TEXT,
)
CAR_COLUMNS = tuple(CAR_SCHEMA.names)
# Columns that a merge sets on insert and never updates.
ATTRIBUTE_COLUMNS = tuple(
    column for column in CAR_COLUMNS if column not in ("link", "price")
)
# Crawled columns that are dropped during cleaning until a backfill adds them to the silver table.
BACKFILL_COLUMN_TYPES = {
    "origin": TEXT,
    "car_condition": TEXT,
    "body_type": TEXT,
    "seats": INT,
}
WIDE_CAR_SCHEMA = extend_schema(CAR_SCHEMA, **BACKFILL_COLUMN_TYPES)

CRAWL_STATE_SCHEMA = build_schema(link=TEXT, price_raw=TEXT)

MODEL_KEYS = ("brand", "model")
SERIES_KEYS = ("brand", "model", "transmission", "fuel_type")
MARKET_KEYS = ("brand", "model", "year", "transmission", "fuel_type")

# Unique key of a scanned ad. Rows with the same key are duplicates.
AD_KEYS = ("scan_id", "pos")

# Event-time ordering of crawled rows, regardless of which batch delivered them.
CRAWL_ORDER = ("crawled_at", "row_id")
