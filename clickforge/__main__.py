"""Run a clickforge job over a folder of tables and write its result.

    python -m clickforge <job> <folder> <output> [--format parquet] [--as-of ISO-TIME] [--master local[*]]

<job> is a job function name from clickforge.jobs (for example
flatten_tracker_events, daily_batch_load, verify_replication).
"""

from __future__ import annotations

import argparse
import sys

from clickforge.jobs import audit, clickstream, loads, replication, reports, streams

MODULES = (clickstream, reports, audit, loads, streams, replication)


def find_job(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickforge", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession
    from clickforge.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    if args.as_of:
        spark.conf.set("clickforge.as_of", args.as_of)
    result = find_job(args.job)(spark, args.folder)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
