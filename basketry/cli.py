"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files basketry.zip basketry/cli.py <job> <tables_dir> <output_dir>
    python -m basketry <job> <tables_dir> <output_dir>
    python -m basketry --list

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever ``spark-submit`` configures.
The output folder must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketry.plans import camp, changes, generated, geography, publishing, robots, sampling, similarity, spending, store, text, timeline
from basketry.streaming import updates

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job of the package by name."""
    modules = [camp, changes, generated, geography, publishing, robots, sampling, similarity, spending, store, text, timeline, updates]
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="basketry", description="Run one basketry job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder with one Parquet table per name")
    parser.add_argument("output_dir", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name}: {doc}")
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("job, tables_dir and output_dir are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"basketry {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    result.write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
