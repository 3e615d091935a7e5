"""Run a job from the command line: ``python -m foldwise JOB DATA_DIR [OUTPUT_DIR]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from foldwise.plans.catalog import Job, get_all_jobs
from foldwise.runtime import build_session
from foldwise.sources.outputs import OutputStore


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or get_all_jobs()
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="foldwise",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="the folder with the input tables, as <name>.parquet"
    )
    parser.add_argument(
        "output_dir",
        nargs="?",
        help="where to publish the result and reports; without it, rows are shown",
    )
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("foldwise").setLevel(logging.INFO)
    spark = build_session()
    job = jobs[args.job]
    job_kwargs = (
        {"output_dir": args.output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, args.data_dir, **job_kwargs)
    if args.output_dir:
        OutputStore(spark, args.output_dir, args.job).report(result=result)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
