"""Bootstrap a lake from an existing clean table and crawl state."""

from collections.abc import Sequence

from forecourt.crawl.state import load_state
from forecourt.jobs import cli
from forecourt.jobs.lake import Lake
from forecourt.operators.merge import require_unique
from forecourt.schemas import CAR_COLUMNS
from forecourt.sources.csv_batches import read_state_file
from forecourt.sources.inputs import Inputs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = cli.build_parser(__doc__, "--lake")
    parser.add_argument(
        "--cars", metavar="PATH", help="a clean table with the ten typed columns"
    )
    parser.add_argument(
        "--format",
        default="parquet",
        help="its format: any that the session can read, such as delta",
    )
    state_group = parser.add_mutually_exclusive_group()
    state_group.add_argument(
        "--state-csv", metavar="FILE", help="a crawl state kept as one CSV file"
    )
    state_group.add_argument(
        "--state-table", metavar="INPUTS", help="the table listing_state of this folder"
    )
    args = parser.parse_args(argv)
    spark = cli.start_session("adopt")
    cars = state_lines = None
    if args.cars:
        cars = spark.read.format(args.format).load(args.cars).select(*CAR_COLUMNS)
        require_unique(cars, ["link"])
    if args.state_csv:
        state_lines = read_state_file(spark, args.state_csv)
    if args.state_table:
        state_lines = Inputs(spark, args.state_table).read("listing_state")
    lake = Lake(
        spark,
        args.lake,
        cars=cars,
        state=None if state_lines is None else load_state(state_lines),
    )
    tables = [
        table
        for table, source in ((lake.cars, cars), (lake.state, state_lines))
        if source is not None
    ]
    if any(table.exists() for table in tables):
        raise SystemExit(f"{args.lake} has such a table already; nothing was adopted.")
    for table in tables:
        table.replace(table.read())


if __name__ == "__main__":
    main()
