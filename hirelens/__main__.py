"""Run one job from the command line.

    python -m hirelens <job> <tables_dir> [--out <folder>] [--rows N]

``<job>`` is any job of ``hirelens.plans`` (for example role_demand_daily,
top_skills, quality_report, load_summary, publish_tables). Without ``--out``
the first rows are shown; with it the full result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hirelens.plans import building, extracting, loading, queries
from hirelens.session import build_session

MODULES = (queries, loading, extracting, building)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if (inspect.isfunction(job) and not name.startswith("_")
                and job.__module__ == module.__name__
                and list(inspect.signature(job).parameters)[:2] == ["spark", "tables_dir"]):
            return job
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hirelens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(f"hirelens-{args.job}", master=args.master)
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
