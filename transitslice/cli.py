"""Command line: cut a feed to a box, a date window or agencies; print its date range.

Run with python (pyspark installed) or spark-submit, e.g.::

    python -m transitslice extract-bbox IN OUT --bbox 2.75,44.0,3.5,44.5
    python -m transitslice extract-date IN OUT --start 20270301 --end 20270630
    spark-submit --py-files transitslice.zip transitslice/__main__.py metadata IN

IN is a folder of Parquet tables, a folder of CSV files, or zipped feeds.
"""

from __future__ import annotations

import argparse
import logging
import sys
import time

from pyspark.sql import SparkSession

from .operators.reports import service_date_range
from .plans.cuts import cut_bbox_then_date, cut_by_agency, cut_by_bbox, cut_by_date
from .plans.extract import run_cut
from .plans.regions import extract_by_regions, parse_regions
from .sources.open import open_feed

log = logging.getLogger("transitslice")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="transitslice", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    def single_line(c: argparse.ArgumentParser) -> None:
        c.add_argument("--single-line", action="append", default=[], metavar="TABLE",
                       help="CSV table without line breaks in its fields: read by many tasks")

    def cut(name: str, text: str) -> argparse.ArgumentParser:
        c = sub.add_parser(name, help=text)
        c.add_argument("input")
        c.add_argument("output")
        single_line(c)
        c.add_argument("--with-parents", action="store_true", help="also keep parent stations of kept stops")
        return c

    cut("extract-bbox", "keep trips calling inside a box").add_argument(
        "--bbox", required=True, help="lon_min,lat_min,lon_max,lat_max")
    d = cut("extract-date", "keep services of a date window")
    d.add_argument("--start", required=True, help="YYYYMMDD")
    d.add_argument("--end", required=True, help="YYYYMMDD")
    cut("extract-agency", "keep routes of chosen agencies").add_argument(
        "--agencies", required=True, help="comma-separated agency ids")
    c = cut("extract-bbox-date", "box cut, then date cut of its result")
    c.add_argument("--bbox", required=True)
    c.add_argument("--start", required=True)
    c.add_argument("--end", required=True)
    r = sub.add_parser("extract-regions", help="one feed per named box, in one job")
    r.add_argument("input")
    r.add_argument("output")
    single_line(r)
    r.add_argument("--region", action="append", required=True, metavar="NAME=BOX")
    m = sub.add_parser("metadata", help="print the service date range")
    m.add_argument("input")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = SparkSession.builder.appName(f"transitslice {args.command}").getOrCreate()
    started = time.perf_counter()
    feed = open_feed(spark, args.input, multi_line={t: False for t in getattr(args, "single_line", [])})
    if args.command == "metadata":
        # One row per feed of a collection (at most one per archive read).
        for row in service_date_range(feed["calendar"], feed.scope).collect():
            prefix = "".join(f"{row[c]}: " for c in feed.scope)
            print(f"{prefix}Service start date: {row['service_start']}")
            print(f"{prefix}Service end date: {row['service_end']}")
    elif args.command == "extract-regions":
        regions = parse_regions(tuple(item.split("=", 1)) for item in args.region)
        out = extract_by_regions(spark, feed.require(), regions, args.output, (args.input,))
        out.show(len(regions) * 11, truncate=False)
    else:
        wp = args.with_parents
        makers = {
            "extract-bbox": lambda k: cut_by_bbox(feed, args.bbox, k, wp),
            "extract-date": lambda k: cut_by_date(feed, args.start, args.end, k, wp),
            "extract-agency": lambda k: cut_by_agency(feed, args.agencies, k, wp),
            "extract-bbox-date": lambda k: cut_bbox_then_date(feed, args.bbox, args.start, args.end, k, wp),
        }
        out = run_cut(spark, makers[args.command], args.output, (args.input,))
        for row in out.collect():
            print(f"{args.output.rstrip('/')}/{row['table']}.txt\t{row['rows']}")
    log.info("done in %.1f s", time.perf_counter() - started)
    return 0


if __name__ == "__main__":
    sys.exit(main())
