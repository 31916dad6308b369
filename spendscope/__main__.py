"""Run one job from the command line.

    python -m spendscope --list
    python -m spendscope avg_spend_by_age_group /data/landed
    python -m spendscope word_count /data/landed --out /data/reports/word_count

A job is any ``run_<name>`` function of the batch or streaming modules; it
reads its tables from the data folder.  Without ``--out`` the first rows are
shown; with it the whole result is written there as Parquet, replacing
earlier output.  Session settings (master, ``spark.checkpoint.dir``, ...)
come from ``spark-submit`` or the Spark defaults.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendscope.plans import callers, calls, exports, history, households, members, orders, people, quality, roundtrips, segments, spend, synth, text, weather
from spendscope.streaming import jobs as streaming

MODULES = [spend, segments, history, households, quality, exports, synth, members, calls, callers, people, text, weather, orders, roundtrips, streaming]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spendscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--n", type=int, help="rows to generate, for the generators")
    parser.add_argument("--seed", type=int, help="seed of the generated rows")
    parser.add_argument("--year", type=int, dest="as_of_year", help="year that ages are taken in, for the spend reports")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    options = {name: getattr(args, name) for name in ("n", "seed", "as_of_year") if getattr(args, name) is not None}
    if unknown := options.keys() - inspect.signature(available[args.job]).parameters.keys():
        parser.error(f"{args.job} has no {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"spendscope {args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
