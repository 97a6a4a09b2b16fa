"""Command-line runner for the named jobs.

    python -m gridlens list
    python -m gridlens run hourly_trend --tables /data/campus --as-of "2025-05-01 00:00:00" --show 20
    python -m gridlens run daily_rollup_upsert --tables /data/campus --day 2025-04-30
    python -m gridlens run scheduled_cleaning --tables /data/campus --out /data/reports/cleaning
    python -m gridlens live --tables /data/campus --format kafka --every "1 second" \\
        --option kafka.bootstrap.servers=broker:9092 --option subscribe=energy.raw

An external scheduler calls it: the cleaning run every ten minutes, the daily
rollup once a night for the previous day, the quality checks as often as
wanted.  Options a job does not take are ignored.  ``live`` runs ingest and
alerts on the meter topic until it is stopped, and goes on from there when
started again.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every named job, by name."""
    from gridlens.plans import alerting, archive, cleaning, consumption, daily, dashboard, forecasting, health, ingest, listings, quality, snapshot
    from gridlens.streaming import alerts as stream_alerts
    from gridlens.streaming import ingest as stream_ingest
    from gridlens.streaming import live, state_tables

    found: dict[str, Callable[..., DataFrame]] = {}
    for module in (
        dashboard,
        daily,
        listings,
        alerting,
        archive,
        cleaning,
        ingest,
        quality,
        forecasting,
        health,
        consumption,
        snapshot,
        stream_ingest,
        stream_alerts,
        state_tables,
        live,
    ):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not name.startswith("_"):
                found[name] = fn
    return dict(sorted(found.items()))


def _options(fn: Callable[..., DataFrame], args: argparse.Namespace) -> dict:
    given = {
        "as_of": args.as_of,
        "building_id": args.building,
        "hours": args.hours,
        "status": args.status,
        "day": args.day,
        "start": args.start,
        "end": args.end,
        "last_id": args.last_id,
    }
    accepted = inspect.signature(fn).parameters
    return {k: v for k, v in given.items() if v is not None and k in accepted}


def run_live(args: argparse.Namespace) -> None:
    """Run the live jobs on a topic: until stopped, or to its present end if no interval is given."""
    from gridlens.session import get_session
    from gridlens.sources.messages import read_message_stream
    from gridlens.streaming.live import start_live_jobs

    spark = get_session(app_name="gridlens-live")
    options = dict(option.split("=", 1) for option in args.option)
    trigger = {"processingTime": args.every} if args.every else None
    queries = start_live_jobs(spark, args.tables, lambda: read_message_stream(spark, args.source, args.format, options), trigger)
    while any(query.isActive for query in queries):
        spark.streams.awaitAnyTermination()  # raises the error of a failed job, which ends both
        spark.streams.resetTerminated()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m gridlens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--as-of", dest="as_of")
    run.add_argument("--building")
    run.add_argument("--hours", type=int)
    run.add_argument("--status")
    run.add_argument("--day")
    run.add_argument("--start")
    run.add_argument("--end")
    run.add_argument("--last-id", dest="last_id", type=int)
    run.add_argument("--out", help="write the result as Parquet here (overwrites)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    live = sub.add_parser("live", help="run ingest and alerts on the meter topic")
    live.add_argument("--tables", required=True, help="folder holding the building and rule tables")
    live.add_argument("--source", help="folder of landed message files; not for a broker")
    live.add_argument("--format", default="parquet", help="kafka, or the format of landed files")
    live.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="an option of the source")
    live.add_argument("--every", help='interval between batches, such as "1 second"; without it the run ends with the topic')
    args = parser.parse_args(argv)

    if args.command == "live":
        run_live(args)
        return 0
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:28s} {summary[0] if summary else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from gridlens.session import get_session

    spark: SparkSession = get_session(app_name=f"gridlens-{args.job}")
    fn = registry[args.job]
    result = fn(spark, args.tables, **_options(fn, args))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
