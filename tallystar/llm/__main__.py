"""Run one corpus job on a directory of tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tallystar.llm import queries
from tallystar.plans.catalog import discover_jobs
from tallystar.session import build_session

JOBS = {
    name: job
    for name, job in discover_jobs(queries).items()
    if "sf_dir" in inspect.signature(job).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="tallystar.llm", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.add_argument(
            "--source",
            required=True,
            help="folder of documents.parquet and what else the job reads",
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
