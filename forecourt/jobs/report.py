"""Run a predefined query and show or save its result. If no name is given, list the available queries."""

from collections.abc import Sequence

from forecourt.jobs import cli
from forecourt.plans.catalog import all_plans


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line."""
    plans = all_plans()
    parser = cli.build_parser(__doc__)
    parser.add_argument("name", nargs="?", choices=plans, metavar="name")
    parser.add_argument(
        "--inputs", default=".", help="folder of input tables, named <table>.parquet"
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    args = parser.parse_args(argv)
    if not args.name:
        print("\n".join(f"{name:28} {plan.__doc__}" for name, plan in plans.items()))
        return
    result = plans[args.name](cli.start_session(args.name), args.inputs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
