"""Run a streaming job over a feed landing folder until everything landed is processed.

Usage::

    python -m sightrank.streaming --job JOB --landing DIR --checkpoint DIR --out DIR [--max-files N]

Jobs: ``dedup`` (first arrival of every detection), ``counts`` (running counts per location and item),
``top-location`` (five most detected items of every location), ``rank`` (ten most detected pairs,
surviving row least by detection time), ``windows`` (hourly event-time counts, two hours of lateness),
``heavy`` (items holding at least one percent of detections) and ``new-items`` (an alert for every item that a
location never had before; ``--known`` is the table that ``new_items.store_known_pairs`` wrote).  Run it again, on a schedule or after a
stop, with the same checkpoint and output folders to continue where it left off.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from . import feed_stream as fs
from .new_items import run_new_item_alerts

JOBS = {
    "dedup": (fs.FIRST_ARRIVAL, lambda: []),
    "counts": (fs.FIRST_ARRIVAL, lambda: [fs.ItemCounts()]),
    "top-location": (fs.FIRST_ARRIVAL, lambda: [fs.ItemCounts(), fs.Ranking(5, per_location=True)]),
    "rank": (fs.LEAST_DETECTION, lambda: [fs.ItemCounts(), fs.Ranking(10, per_location=False)]),
    "windows": (fs.FIRST_ARRIVAL, lambda: [fs.HourlyWindows()]),
    "heavy": (fs.FIRST_ARRIVAL, lambda: [fs.HeavyItems()]),
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description="Process landed feed files with a streaming job.")
    parser.add_argument("--job", choices=[*sorted(JOBS), "new-items"], required=True)
    parser.add_argument("--landing", required=True, help="folder the feed files land in")
    parser.add_argument("--checkpoint", required=True, help="streaming checkpoint folder (shared storage)")
    parser.add_argument("--out", required=True, help="output folder of the job")
    parser.add_argument("--max-files", type=int, default=1, help="landed files per micro-batch")
    parser.add_argument("--known", help="stored (location, item) pairs, for the new-items job")
    args = parser.parse_args(argv)
    if args.job == "new-items" and not args.known:
        parser.error("--job new-items needs --known")
    spark = SparkSession.builder.appName(f"feed-stream-{args.job}").getOrCreate()
    if args.job == "new-items":
        run_new_item_alerts(spark, args.landing, args.known, args.checkpoint, args.out, args.max_files)
        return
    order, handlers = JOBS[args.job]
    fs.run_feed_stream(spark, args.landing, args.checkpoint, args.out, order, handlers(), args.max_files)


if __name__ == "__main__":
    main()
