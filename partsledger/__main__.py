"""Command line: run one job over a snapshot folder and write its result.

    python -m partsledger list
    python -m partsledger warehouse_margin /data/erp/2024-12-20 /out/warehouse_margin
    python -m partsledger sales_by_state /data/erp/2024-12-20 /out/sales --format csv

On a cluster, submit it with spark-submit (master and resources come from
there); ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from partsledger.session import build_session

MODULES = ("costing", "margins", "reports", "intake", "shipping", "validation", "runs", "streams", "uploads")


def jobs() -> dict:
    """Every job function ``(spark, folder) -> DataFrame`` of the plan modules, by name."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"partsledger.plans.{name}")
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "source"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="partsledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source", nargs="?", help="snapshot folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--master", default=None, help="e.g. local[8] for a local run")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.source or not args.output:
        parser.error(f"unknown job {args.job!r} or missing folders; try 'list'")
    spark = build_session(args.master)
    result = available[args.job](spark, args.source)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
