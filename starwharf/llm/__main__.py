"""Run a single corpus operator against a data directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from starwharf.llm.queries import JOBS
from starwharf.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, and show or save its result."""
    parser = argparse.ArgumentParser(
        prog="python -m starwharf.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument(
            "data", help="folder with documents, benchmark and pages as Parquet"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new folder as Parquet"
        )
    args = parser.parse_args(argv)

    result_df = JOBS[args.job](start_session(), args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
