"""Run one job over a folder of hospital tables.

    python -m wardflow JOB FOLDER [--master local[8]] [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the whole result is
written there as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from wardflow import jobs
from wardflow.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "document_collections"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardflow", description="Run one hospital-records job over a folder of tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet for each table")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
