"""Export data for an external crawler: the links whose detail pages need fetching, or the crawl state as CSV.

Each export is a full snapshot in a new directory and supersedes the previous one. The command prints its path.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from forecourt.crawl.changes import changes_before_stop
from forecourt.crawl.scans import PLACE_ON_PAGE, ads_read
from forecourt.jobs import cli
from forecourt.jobs.ingest import DEFAULT_RULES, ScanRules, add_scan_options, scan_rules
from forecourt.jobs.lake import Lake
from forecourt.operators.picks import first_per_key
from forecourt.schemas import AD_KEYS, CRAWL_STATE_SCHEMA
from forecourt.sources.commits import CommitFolder
from forecourt.sources.csv_batches import batch_writer, read_batches
from forecourt.sources.inputs import Inputs
from forecourt.workspace import materialize_if_large

LINKS, STATE = "links_to_fetch", "state_csv"


def enqueue_links(
    lake: Lake, listing_pages: DataFrame, rules: ScanRules = DEFAULT_RULES
) -> DataFrame:
    """Save and return the new or repriced links found before each scan stops, keeping the first such ad per link.

    Sort the result by `scan_id`, `page_num` and `ad_num` to get scan order. The crawl state is not modified.
    """
    ads = materialize_if_large(ads_read(listing_pages, rules.page_cap, rules.site))
    change_columns = ("change_type", "old_price_raw")
    changed_ads = changes_before_stop(
        ads,
        lake.state.read(),
        "link",
        *change_columns,
        "price_raw",
        streak=rules.streak,
        ignore_format=rules.ignore_format,
    )
    first_ads = first_per_key(changed_ads, ["link"], AD_KEYS)
    return lake.save(
        LINKS,
        first_ads.selectExpr(
            "link", "scan_id", *PLACE_ON_PAGE, *change_columns, "price_raw"
        ),
    )


def export_state(lake: Lake) -> DataFrame:
    """Write each link and its saved raw price in the crawler's CSV format, then read back and return the export."""
    writer = batch_writer(lake.state.read(), fields=CRAWL_STATE_SCHEMA.names)
    CommitFolder(lake.spark, f"{lake.root}/{STATE}").write(writer, "snapshot")
    return read_batches(lake.spark, [lake.newest_folder(STATE)], CRAWL_STATE_SCHEMA)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected export from the command line."""
    parser = cli.build_parser(__doc__, "--lake")
    export_group = parser.add_mutually_exclusive_group(required=True)
    export_group.add_argument(
        "--links",
        metavar="INPUTS",
        help="list the links wanted by the listing_pages of this folder",
    )
    export_group.add_argument(
        "--state", action="store_true", help="export the crawl state"
    )
    add_scan_options(parser)
    args = parser.parse_args(argv)
    lake = Lake(cli.start_session("handover"), args.lake)
    if args.state:
        export_state(lake)
    else:
        enqueue_links(
            lake, Inputs(lake.spark, args.links).read("listing_pages"), scan_rules(args)
        )
    print(lake.newest_folder(STATE if args.state else LINKS))


if __name__ == "__main__":
    main()
