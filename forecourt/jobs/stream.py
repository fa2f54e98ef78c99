"""Run or resume one of the streaming jobs."""

from collections.abc import Sequence

from forecourt.jobs import cli
from forecourt.sources.inputs import Inputs
from forecourt.streaming.feeds import FEEDS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    parser = cli.build_parser(__doc__, "--lake", "--inputs")
    parser.add_argument("name", choices=FEEDS)
    parser.add_argument(
        "--every",
        help='keep running at an interval such as "5 minutes" (default: catch up and stop)',
    )
    parser.add_argument(
        "--files-per-slice", type=int, help="most input files to take in at once"
    )
    args = parser.parse_args(argv)
    inputs = Inputs(cli.start_session(args.name), args.inputs, args.files_per_slice)
    job, stream = FEEDS[args.name](inputs, f"{args.lake}/streams/{args.name}")
    job.start(stream, args.every).awaitTermination()


if __name__ == "__main__":
    main()
