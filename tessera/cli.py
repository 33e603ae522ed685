"""Run one job from the command line and write its result as Parquet (or print it).

    python -m tessera.cli list
    python -m tessera.cli run price_trend --root /data/tables --out /data/out/price_trend
    python -m tessera.cli run company_quarterly_sales --root /data/tables --show 20

Tables that last between runs live below a warehouse folder:

    python -m tessera.cli load companies --stage /data/stage --warehouse /data/warehouse
    python -m tessera.cli load prices --stage /data/feed --warehouse /data/warehouse
    python -m tessera.cli load documents --stage /data/filings --warehouse /data/warehouse
    python -m tessera.cli companies update --column company_name --value oops --warehouse /data/warehouse
    python -m tessera.cli companies restore --warehouse /data/warehouse

Jobs are the ``*_job(spark, root)`` functions of ``tessera.plans`` and
``tessera.sources.stage``; a job's name is the function name without the
``_job`` suffix.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import companies, documents, fact_store, filings, history, lab, loads, price_feed, prices, stored
from tessera.session import build_session
from tessera.sources import stage

MODULES = [prices, filings, loads, companies, history, stored, fact_store, lab, stage]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name, from the modules above."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def load_stage(args: argparse.Namespace) -> int:
    """Load staged files and print how many rows the table has now."""
    spark = build_session(args.master)
    chosen = {"pattern": args.pattern} if args.pattern else {}
    if args.kind == "companies":
        table = loads.load_stage_folder(spark, args.stage, warehouse=args.warehouse, **chosen)
    elif args.kind == "prices":
        table = price_feed.load_price_feed(spark, args.stage, warehouse=args.warehouse, **chosen)
    else:
        table = documents.load_json_documents(spark, args.stage, f"{args.warehouse}/documents")
    print(table.count(), "rows")
    return 0


def change_companies(args: argparse.Namespace) -> int:
    """Update, restore or empty the company table that an earlier run loaded."""
    loader = loads.CompanyLoader(build_session(args.master), args.warehouse)
    if args.action == "update":
        print(loader.update(args.column, args.value))
    elif args.action == "truncate":
        loader.truncate()
    else:
        update = loader.tables.last_statement("UPDATE", loads.TARGET_TABLE)
        if update is None:
            print("no update to undo", file=sys.stderr)
            return 1
        print(loader.restore(update))
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    load = sub.add_parser("load", help="load staged files into a table that stays")
    load.add_argument("kind", choices=["companies", "prices", "documents"])
    load.add_argument("--stage", required=True, help="folder of the staged files")
    load.add_argument("--pattern", help="regular expression that a file's relative path must match in full")
    change = sub.add_parser("companies", help="change the loaded company table, or undo the last update")
    change.add_argument("action", choices=["update", "restore", "truncate"])
    change.add_argument("--column", default="company_name")
    change.add_argument("--value", default="")
    for command in (load, change):
        command.add_argument("--warehouse", required=True, help="folder of the tables")
        command.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            analysis = getattr(inspect.getmodule(fn), name, None)
            doc = inspect.getdoc(fn) or (inspect.getdoc(analysis) if analysis else "") or ""
            print(f"{name:32s} {doc.splitlines()[0] if doc else ''}")
        return 0
    if args.command == "load":
        return load_stage(args)
    if args.command == "companies":
        return change_companies(args)
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(args.master)
    df = available[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
