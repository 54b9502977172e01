"""Run a crema job from the command line.

    python -m crema list
    python -m crema run profile_build /data/shop
    python -m crema run growth_series_report /data/shop --save /reports/growth --format json
    spark-submit --py-files crema.zip -m crema run tag_coverage /data/shop --show 20

``run`` builds the job's DataFrame from the tables in SOURCE; ``--save`` writes
the result (overwriting), ``--show`` prints the first rows. Jobs that store
their own output (profile table, exports, streams) write it under
``spark.checkpoint.dir`` unless given ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from crema.plans import activity_jobs, analytics_jobs, audience_jobs, date_jobs, profile_jobs, report_jobs
from crema.session import configure
from crema.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Public functions of the job modules whose first parameters are (spark, source)."""
    jobs = {}
    for module in (profile_jobs, audience_jobs, report_jobs, date_jobs, activity_jobs, analytics_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="crema")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("source", help="folder (or catalog path) holding the raw tables")
    run.add_argument("--out", help="output folder for jobs that store their own output")
    run.add_argument("--save", help="write the returned result here")
    run.add_argument("--format", default="parquet", help="format of --save (parquet, json, csv)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `python -m crema list`")
    spark = configure(
        SparkSession.builder.appName(f"crema {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    )
    fn = jobs[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.source, **kwargs)
    if args.save:
        result.write.mode("overwrite").format(args.format).save(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
