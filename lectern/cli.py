"""Run an academy job from a shell.

    spark-submit --py-files lectern.zip lectern/cli.py course_overview /data/academy \\
        --param teacher_id=5 --param levels=Beginner,Advanced --write /data/reports/overview

``--param`` values are read as JSON when they parse (numbers, lists,
``null``), else as text; a comma-separated value for ``levels`` becomes a
list.  Without ``--write`` the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import json

from lectern.plans import jobs
from lectern.session import academy_session


def _value(key: str, text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text.split(",") if key == "levels" else text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run an academy job over a folder of tables.")
    parser.add_argument("job", help="job name, e.g. course_overview")
    parser.add_argument("path", help="folder holding <table>.parquet for each table")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--write", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --write")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    params = {}
    for item in args.param:
        key, _, text = item.partition("=")
        params[key] = _value(key, text)

    spark = academy_session(f"lectern-{args.job}")
    result = job(spark, args.path, **params)
    if args.write:
        result.write.parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
