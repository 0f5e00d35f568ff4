"""Command line: ``python -m sluice list`` and
``python -m sluice run JOB DATA_DIR OUT [--format parquet|csv|json] [--master local[*]]``.

``run`` executes one ready-made job over the tables in ``DATA_DIR`` and writes
its result to ``OUT``."""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import event_time, generators, ingest, joins, levels, monitoring, quality, sensor, text

MODULES = (sensor, event_time, joins, text, ingest, generators, quality, monitoring, levels)


def jobs() -> dict[str, object]:
    """Every public ``f(spark, data_dir)`` job of the plan modules, by function name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sluice")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.cmd == "list":
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m sluice list`", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from .session import use_utc

    builder = SparkSession.builder.appName(f"sluice-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    use_utc(spark)
    df = registry[args.job](spark, args.data_dir)
    df.write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
