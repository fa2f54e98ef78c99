"""Maintenance jobs for a lake's auxiliary tables. Each job returns the table it wrote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from forecourt.cleaning.audits import get_rejected_rows
from forecourt.cleaning.listings import (
    get_valid_listings_with_raw_titles,
    get_valid_listings,
    normalize_titles,
)
from forecourt.crawl.changes import NEW, UPDATE
from forecourt.crawl.fetches import find_unusable_fetches
from forecourt.crawl.state import get_state_updates
from forecourt.history.merges import market_refreshes
from forecourt.history.sightings import with_availability
from forecourt.jobs import cli
from forecourt.jobs.lake import Lake
from forecourt.jobs.silver import batch_hashes, of_batches
from forecourt.marts.markets import baseline, market_prices
from forecourt.operators.merge import build_update_assignments
from forecourt.operators.picks import last_per_key, deduplicate
from forecourt.operators.skew import skew_safe_join
from forecourt.schemas import MARKET_KEYS
from forecourt.sources.csv_batches import read_daily_batches, write_daily_batches
from forecourt.sources.inputs import Inputs
from forecourt.sources.literals import create_literal_df
from forecourt.workspace import materialize


class StaleBaselineError(RuntimeError):
    """Raised when a batch was merged without a baseline refresh, so its effect on the medians can't be computed."""


def quarantine_fetches(lake: Lake, detail_pages: DataFrame) -> DataFrame:
    """Write unusable detail page fetches and their failure reasons to `quarantined_fetches`."""
    return lake.save("quarantined_fetches", find_unusable_fetches(detail_pages))


def quarantine_rejects(lake: Lake, raw_df: DataFrame) -> DataFrame:
    """Split the distinct raw rows into `accepted_rows` (typed) and `quarantined_rows` (as crawled)."""
    lake.save(
        "accepted_rows",
        normalize_titles(
            deduplicate(get_valid_listings_with_raw_titles(raw_df), ["row_id"])
        ),
    )
    return lake.save("quarantined_rows", get_rejected_rows(raw_df))


def update_crawl_state(lake: Lake, raw_df: DataFrame, run_id: str) -> DataFrame:
    """Upsert crawled prices into the crawl state, skipping the write if there are no crawled rows.

    Returns the state with this run's `outcome` for each link: kept, added or replaced.
    """
    if not raw_df.where("link IS NOT NULL").isEmpty():
        updates = get_state_updates(raw_df).withColumns(
            {"run": lit(run_id), "change_type": lit(NEW)}
        )
        lake.state.merge(
            updates,
            {
                **build_update_assignments("price_raw", "run"),
                "change_type": f"'{UPDATE}'",
            },
            run_id,
        )
    write_outcome = when(col("change_type") == NEW, "added").otherwise("replaced")
    outcome = when(col("run") == run_id, write_outcome).otherwise("kept")
    return lake.state.read().select("link", "price_raw", outcome.alias("outcome"))


def record_availability(lake: Lake, cars: DataFrame, ads: DataFrame) -> DataFrame:
    """Write `cars` to `cars_with_availability`, flagging those still listed on the site."""
    return lake.save("cars_with_availability", with_availability(cars, ads))


def refresh_baseline(lake: Lake, cars: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Upsert the market medians changed by each unmerged batch into `baseline_refreshes` and return that table.

    `cars` must not include those batches yet, so run this before merging them. Raises StaleBaselineError if a
    batch was merged without a refresh. Only the affected markets are rewritten in `market_baseline`, which then
    matches the baseline of the merged table.
    """
    merged, refreshed = (
        set(map(tuple, log.read().collect()))
        for log in (lake.merged_batches, lake.refreshed_batches)
    )
    if unrefreshed := merged - refreshed:
        raise StaleBaselineError(
            f"The batch of {min(unrefreshed)[0]} is merged already. Rebuild the baseline instead."
        )
    if pending := batch_hashes(raw_df).items() - merged:
        history = materialize(
            market_refreshes(
                get_valid_listings(of_batches(raw_df, dict(pending))), cars
            )
        )
        latest = last_per_key(history, MARKET_KEYS, ["batch_date"]).select(
            lake.baseline.schema.names
        )
        if not lake.baseline.exists():
            unaffected_cars = skew_safe_join(
                cars, history.select(*MARKET_KEYS).distinct(), MARKET_KEYS, "left_anti"
            )
            latest = latest.unionByName(baseline(market_prices(unaffected_cars)))
        lake.baseline.upsert(latest)
        lake.refreshes.upsert(history)
        lake.refreshed_batches.append(
            create_literal_df(
                lake.spark, pending - refreshed, lake.refreshed_batches.schema
            )
        )
    metric_columns = "total_cars_in_market", "median_price", "changed_listings"
    return lake.refreshes.read().select("batch_date", *MARKET_KEYS, *metric_columns)


def rebuild_baseline(lake: Lake) -> DataFrame:
    """Recompute `market_baseline` from the clean table. Use this after batches were merged without a refresh."""
    lake.require_cars()
    lake.baseline.replace(baseline(market_prices(lake.cars.read())))
    lake.refreshed_batches.replace(lake.merged_batches.read())
    return lake.baseline.read()


def export_batches(lake: Lake, raw_df: DataFrame) -> DataFrame:
    """Write deduplicated raw rows to `daily_csv` in the crawler's format, overwriting the dates they cover."""
    output_dir = f"{lake.root}/daily_csv"
    write_daily_batches(deduplicate(raw_df, ["row_id"]), output_dir)
    return read_daily_batches(lake.spark, output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the jobs from the command line."""
    parser = cli.build_parser(
        "Maintain one of the side tables of a lake.", "--lake", "--inputs", "--run"
    )
    parser.add_argument(
        "job",
        choices=(
            "fetches",
            "rejects",
            "state",
            "availability",
            "baseline",
            "rebuild",
            "csv",
        ),
    )
    args = parser.parse_args(argv)
    spark = cli.start_session(args.job)
    lake = Lake(spark, args.lake)
    inputs = Inputs(spark, args.inputs)
    match args.job:
        case "fetches":
            quarantine_fetches(lake, inputs.read("detail_pages"))
        case "rejects":
            quarantine_rejects(lake, inputs.read("bronze_listings"))
        case "state":
            update_crawl_state(
                lake, inputs.read("bronze_listings"), f"catch-up-{args.run}"
            )
        case "availability":
            record_availability(lake, lake.cars.read(), inputs.read("scanned_ads"))
        case "baseline":
            refresh_baseline(lake, lake.cars.read(), inputs.read("bronze_listings"))
        case "rebuild":
            rebuild_baseline(lake)
        case "csv":
            export_batches(lake, inputs.read("bronze_listings"))


if __name__ == "__main__":
    main()
