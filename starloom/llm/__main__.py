"""Entry point for corpus jobs: ``python -m starloom.llm JOB DATA_FOLDER OUTPUT_FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.llm.jobs import JOBS
from starloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and write its result as Parquet."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="starloom.llm",
        epilog="\n".join(
            f"{name}: {job.__doc__}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument("data", help="folder with the corpus tables")
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](
        SparkSession.getActiveSession() or build_session(), args.data
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
