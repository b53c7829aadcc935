"""Run one job from the command line.

    python -m postlake JOB DATA_DIR [--out PATH] [--show N] [--master URL]

JOB is the name of a job function (for example `top_users`, `message_backfill`
or `stream_ingest`); DATA_DIR is the folder holding the input tables.  With
--out the result is written there as Parquet (the folder must not exist yet;
nothing is overwritten), otherwise the first N rows are printed.  Jobs that write tables place them under the
session's `spark.checkpoint.dir`.
"""

import argparse
import sys

from postlake.plans import (
    authors,
    changes,
    discussions,
    feed_audit,
    keyword_index,
    landing_jobs,
    language,
    near_duplicates,
    post_reports,
    rebuild,
    recovery,
    retweets,
    search,
    store_jobs,
    table_jobs,
    topics,
)
from postlake.session import build_session
from postlake.streaming import jobs as streaming_jobs

JOB_MODULES = [
    post_reports,
    authors,
    changes,
    discussions,
    feed_audit,
    keyword_index,
    landing_jobs,
    language,
    near_duplicates,
    rebuild,
    recovery,
    retweets,
    search,
    store_jobs,
    table_jobs,
    topics,
    streaming_jobs,
]


def find_job(name: str):
    """The job function called `name` in one of the job modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", None) == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None, spark=None) -> int:
    """Parse the arguments, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m postlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result to this new folder as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master URL, when not set by spark-submit")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    session = spark or build_session(f"postlake-{args.job}", master=args.master)
    result = job(session, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
