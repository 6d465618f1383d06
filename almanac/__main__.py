"""Command line: run the loads against an archive folder.

    python -m almanac load-all ROOT [--temperature-location P] [--pressure-location P]
    python -m almanac load {temperature,pressure} ROOT [--location P] [--text] [--strict]
    python -m almanac load-text {temperature,pressure} LAYOUTS LAYOUT=PATH... [--location P] [--text]
    python -m almanac reconcile ROOT

ROOT holds the Parquet tables ``obs_lines``, ``deliveries`` and ``layouts``.
LAYOUTS is the Parquet table of layouts; each PATH holds the text files of one.
Under ``spark-submit`` the cluster's session settings apply; run directly,
a local session is started.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from almanac.plans import load, text_load
from almanac.session import RECOMMENDED_CONF


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("almanac")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="almanac", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    every = sub.add_parser("load-all", help="load temperature, then pressure")
    every.add_argument("root")
    every.add_argument("--temperature-location")
    every.add_argument("--pressure-location")
    one = sub.add_parser("load", help="load one family")
    one.add_argument("family", choices=["temperature", "pressure"])
    one.add_argument("root")
    one.add_argument("--location")
    one.add_argument("--text", action="store_true", help="all-string form with 'NaN' for missing")
    one.add_argument("--strict", action="store_true", help="abort on any malformed line")
    text = sub.add_parser("load-text", help="load text files, one path per layout")
    text.add_argument("family", choices=["temperature", "pressure"])
    text.add_argument("layouts")
    text.add_argument("paths", nargs="+", metavar="LAYOUT=PATH")
    text.add_argument("--location")
    text.add_argument("--text", action="store_true", help="all-string form with 'NaN' for missing")
    rec = sub.add_parser("reconcile", help="compare line counts with the published tables")
    rec.add_argument("root")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = _session()
    if args.command == "load-all":
        report = load.load_all(spark, args.root, args.temperature_location, args.pressure_location)
    elif args.command == "load":
        report = load.load_family(
            spark,
            args.root,
            args.family,
            args.location,
            typed=not args.text,
            on_malformed="fail" if args.strict else "drop",
        )
    elif args.command == "load-text":
        paths = dict(p.partition("=")[::2] for p in args.paths)
        layouts = spark.read.parquet(args.layouts)
        report = text_load.load_text(spark, paths, layouts, args.family, location=args.location, typed=not args.text)
    else:
        report = load.reconcile_load_counts(spark, args.root)
    report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
