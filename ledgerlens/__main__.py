"""Run one job from the command line and write its result as Parquet.

    python -m ledgerlens JOB TABLES_DIR OUT_PATH [--master local[8]]

``TABLES_DIR`` holds the input tables as ``<name>.parquet``; the result of
``ledgerlens.jobs.JOB`` is written to ``OUT_PATH`` (replaced if present).
``python -m ledgerlens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlens import jobs
from ledgerlens.session import build_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("tables_dir", nargs="?")
    p.add_argument("out_path", nargs="?")
    p.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    p.add_argument("--list", action="store_true", help="print the job names and exit")
    args = p.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.tables_dir or not args.out_path:
        p.error("give a known JOB, TABLES_DIR and OUT_PATH (see --list)")
    spark = build_session(args.master, f"ledgerlens-{args.job}")
    getattr(jobs, args.job)(spark, args.tables_dir).write.mode("overwrite").parquet(args.out_path)


if __name__ == "__main__":
    main()
