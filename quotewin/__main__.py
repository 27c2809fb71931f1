"""Starts the quote analyses on a landing folder: ``spark-submit`` this file, or run
``python -m quotewin LANDING OUT``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quotewin.streaming.analyses import run_all


def arguments(given: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="quotewin", description="Ranks quoted stocks per window as poll files land.")
    parser.add_argument("landing", help="folder that collectors write poll files to")
    parser.add_argument("out", help="folder for rankings and stream progress")
    parser.add_argument("--run-for", type=float, default=1810, metavar="SECONDS", help="how long to watch (default: %(default)s)")
    parser.add_argument("--every", default="60 seconds", metavar="INTERVAL", help="time between triggers (default: %(default)s)")
    parser.add_argument("--replay", action="store_true", help="process the files present now, then end")
    parser.add_argument("--quiet", action="store_true", help="do not print each window's first rows")
    return parser.parse_args(given)


def main(given: list[str] | None = None) -> None:
    args = arguments(given)
    spark = SparkSession.builder.appName("quotewin").getOrCreate()
    run_all(spark, args.landing, args.out, run_for=args.run_for, replay=args.replay, every=args.every, show=not args.quiet)


if __name__ == "__main__":
    main()
