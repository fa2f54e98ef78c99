"""Backfill the clean table with the origin, condition, body type and seats columns that cleaning drops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from forecourt.functions.numbers import whole_number
from forecourt.jobs import cli
from forecourt.jobs.lake import Lake
from forecourt.schemas import BACKFILL_COLUMN_TYPES, CRAWL_ORDER, WIDE_CAR_SCHEMA
from forecourt.sources.inputs import Inputs
from forecourt.sources.literals import add_missing_columns


def backfill(lake: Lake, raw: DataFrame) -> DataFrame:
    """Set each stored car's four backfill columns to their latest non-empty `raw` values and return the stored table.

    Seats are parsed as an integer, or null if unparseable. An attribute that was never crawled keeps its current
    value, initially null. Later merges preserve the extended schema.
    """
    lake.require_cars()
    sort_key = struct(*CRAWL_ORDER)
    latest = struct(
        *(
            max_by(name, when(col(name) != "", sort_key)).alias(name)
            for name in BACKFILL_COLUMN_TYPES
        )
    )
    latest_by_link = raw.groupBy("link").agg(latest.alias("crawled"))
    raw_values = {name: col("crawled")[name] for name in BACKFILL_COLUMN_TYPES}
    parsed_values = raw_values | {"seats": whole_number(raw_values["seats"], "int")}
    updates = {
        name: when(raw_values[name].isNull(), col(name)).otherwise(parsed_values[name])
        for name in BACKFILL_COLUMN_TYPES
    }
    cars = add_missing_columns(WIDE_CAR_SCHEMA, lake.cars.read()).join(
        latest_by_link, "link", "left"
    )
    lake.cars.reshape(cars.withColumns(updates), WIDE_CAR_SCHEMA)
    return lake.cars.read()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    args = cli.build_parser(__doc__, "--lake", "--inputs").parse_args(argv)
    spark = cli.start_session("backfill")
    backfill(Lake(spark, args.lake), Inputs(spark, args.inputs).read("bronze_listings"))


if __name__ == "__main__":
    main()
