"""Command line: build the models, run one report, or run the data-quality report.

    python -m engagekit build   --data /data/raw --out /data/published
    python -m engagekit report  cohort_retention --data /data/raw --out /data/reports/retention
    python -m engagekit quality --data /data/raw --out /data/quality
    python -m engagekit list

`--as-of` (YYYY-MM-DD) sets the reporting date; `--master` a Spark master
for local runs.  Report output is written as Parquet to `--out`.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date, datetime

from engagekit.plans import loads, reports
from engagekit.plans.quality_report import quality_report_job
from engagekit.settings import ReportSettings, build_session

SUFFIX = "_report"


def report_jobs() -> dict:
    """Every report job of `engagekit.plans.reports`, by report name."""
    return {name[: -len(SUFFIX)]: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
            if name.endswith(SUFFIX) and fn.__module__ == reports.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="engagekit")
    parser.add_argument("command", choices=["build", "report", "quality", "list"])
    parser.add_argument("name", nargs="?")
    parser.add_argument("--data")
    parser.add_argument("--out")
    parser.add_argument("--as-of")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    jobs = report_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return
    settings = ReportSettings()
    if args.as_of:
        as_of = date.fromisoformat(args.as_of)
        settings = ReportSettings(as_of=as_of, run_ts=datetime.combine(as_of, datetime.min.time()))
    spark = build_session(master=args.master)
    if args.command == "build":
        loads.build_all_models_job(spark, args.data, settings, output_dir=args.out).show(truncate=False)
    elif args.command == "quality":
        quality_report_job(spark, args.data, settings, output_dir=args.out).show(100, truncate=False)
    else:
        if args.name not in jobs:
            parser.error(f"unknown report {args.name!r}; see `engagekit list`")
        jobs[args.name](spark, args.data, settings).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
