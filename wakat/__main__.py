"""Run one job from the command line.

    python -m wakat reports.regional_demand /data/postings
    python -m wakat layers.refresh_layers /data/postings --out /data/out/mart

The job is named as ``<module>.<function>`` of :mod:`wakat.plans` (modules
``reports``, ``layers``, ``publish``, ``feed_jobs``, ``streams``); it is called with the
session and the data folder.  Its result is shown, or written as Parquet to
``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from wakat.session import build_session

PLAN_MODULES = ("reports", "layers", "publish", "feed_jobs", "streams")


def resolve(name: str):
    module, _, func = name.partition(".")
    if module not in PLAN_MODULES or not func:
        raise SystemExit(f"job must be <module>.<function> with module in {', '.join(PLAN_MODULES)}")
    job = getattr(importlib.import_module(f"wakat.plans.{module}"), func, None)
    if not callable(job):
        raise SystemExit(f"no job named {name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wakat", description="Run one wakat job.")
    parser.add_argument("job", help="<module>.<function>, for example reports.regional_demand")
    parser.add_argument("root", help="folder holding the layer tables")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of showing it")
    parser.add_argument("--master", help="Spark master, for example local[8]; the cluster's default if omitted")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = build_session(args.master)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
