"""Run one job by name over a folder of raw shop exports.

    python -m wrenchbay list
    python -m wrenchbay run payment_mix /data/shop-export [--show 20] [--out /shared/results/payment_mix]
    python -m wrenchbay run delete_customer /data/shop-export --set customer_id=C-000000123
    python -m wrenchbay run edit_stored_tables /shared/tables --set edit=delete_customer --set customer_id=C-000000123

`--out` writes the result as Parquet (a new version, made current when done).
`--set` gives a job a value by name; a value of `null` stands for none.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wrenchbay import jobs
from wrenchbay.session import build_session
from wrenchbay.sources.store import write_versioned


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wrenchbay")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet exports")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a value for the job; may be repeated")
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see `python -m wrenchbay list`")
    values = dict(v.split("=", 1) if "=" in v else parser.error(f"--set needs NAME=VALUE, not {v!r}") for v in args.set)
    values = {name: None if value == "null" else value for name, value in values.items()}
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.root, **values)
    if args.out:
        print(write_versioned(result, args.out))
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
