"""Run one corpus job over a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from ledgerloom.llm.jobs import JOBS
from ledgerloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and either write its result as Parquet or show the first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m ledgerloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0].replace("``", "")
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--result", help="new folder for the whole result as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(build_session(), args.data)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
