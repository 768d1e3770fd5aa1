"""Command line: fetch forecasts, run the daily load over a landing folder, or any job over a folder of tables.

    python -m skyfold fetch --places FILE --url URL --landing DIR [--header NAME=VALUE] [--clock ISO-TIME]
    python -m skyfold load --landing DIR --root DIR [--history DIR] [--clock ISO-TIME]
        [--only ingest|flatten|version]
    python -m skyfold repair --root DIR [--corrections FILE]
    python -m skyfold rollback --root DIR --before ISO-TIME
    python -m skyfold job NAME --data DIR [--out DIR]
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from skyfold.session import build_session


def _clock(text: str | None) -> dt.datetime:
    if not text:
        return dt.datetime.now(dt.timezone.utc)
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _jobs() -> dict:
    from skyfold.plans import ingest, layers, streams

    jobs = {}
    for module in (layers, ingest, streams):
        for name, obj in vars(module).items():
            if inspect.isfunction(obj) and obj.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(obj).parameters)[:2] == ["spark", "data_dir"]:
                    jobs[name] = obj
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skyfold")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="landed files -> RAW -> FLAT -> HISTORY, one run")
    load.add_argument("--landing", required=True, help="landing folder holding the JSON files")
    load.add_argument("--root", required=True, help="folder of the RAW, FLAT and HISTORY tables")
    load.add_argument("--history", help="Parquet HISTORY to start from (first run only)")
    load.add_argument("--clock", help="run time, ISO format (default: now, UTC)")
    load.add_argument("--only", choices=["ingest", "flatten", "version"], help="run one step alone")
    load.add_argument("--set-aside", action="store_true", help="keep files with bad values out instead of parking the batch")
    load.add_argument("--tidy", metavar="DIR", help="then move loaded files to DIR/archive and rejected ones to DIR/rejected")
    repair = sub.add_parser("repair", help="correct parked values, so that the next load takes them in")
    repair.add_argument("--root", required=True, help="folder of the RAW, FLAT and HISTORY tables")
    repair.add_argument(
        "--corrections",
        help="CSV with load_date, filename, column_name, text, value; without it uncastable values become NULL",
    )
    rollback = sub.add_parser("rollback", help="undo the loads of HISTORY since a time")
    rollback.add_argument("--root", required=True, help="folder of the RAW, FLAT and HISTORY tables")
    rollback.add_argument("--before", required=True, help="loads made at or after this time are undone, ISO format")
    fetch = sub.add_parser("fetch", help="fetch the forecast of every active place into the landing folder")
    fetch.add_argument("--places", required=True, help="Parquet table of places")
    fetch.add_argument("--url", required=True, help="address of the forecast service")
    fetch.add_argument("--header", action="append", default=[], help="NAME=VALUE, sent with each request")
    fetch.add_argument("--landing", required=True, help="landing folder for the JSON files")
    fetch.add_argument("--clock", help="run time, ISO format (default: now, UTC)")
    fetch.add_argument("--attempts", type=int, default=3, help="requests in all for a place whose answer fails for a passing reason")
    fetch.add_argument("--answers", help="shared folder that records settled requests; the same --clock asks only for the rest")
    job = sub.add_parser("job", help="run one job over a folder of tables")
    job.add_argument("name")
    job.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    job.add_argument("--out", help="write the result here as Parquet instead of printing it")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"skyfold-{args.command}")
    if args.command == "fetch":
        from skyfold.sources.fetch import Retries, fetch_places, http_transport

        transport = http_transport(args.url, dict(h.split("=", 1) for h in args.header))
        places, retries = spark.read.parquet(args.places), Retries(args.attempts)
        outcomes = fetch_places(places, _clock(args.clock), transport, args.landing, retries=retries, answers=args.answers)
        counts = {r["status"]: r["count"] for r in outcomes.groupBy("status").count().collect()}
        print(f"fetched: {counts.get('Success', 0)}, failed: {counts.get('Failure', 0)}")
        return 0
    if args.command == "load":
        from skyfold.plans.streams import STEPS, ForecastLoad
        from skyfold.sources import landing

        seed = spark.read.parquet(args.history) if args.history else None
        run = ForecastLoad(spark, args.root, seed, args.set_aside, by_name=not args.tidy)
        steps = [args.only] if args.only else STEPS
        history = run.run(landing.inventory_from_folder(spark, args.landing), _clock(args.clock), steps)
        print(f"HISTORY rows: {history.count()}")
        if args.tidy:
            print(f"moved files: {run.ingest.tidy(args.landing, args.tidy)}")
        for failure in run.failures:
            print(f"parked for retry: {failure}", file=sys.stderr)
        return 1 if run.failures else 0
    if args.command in ("repair", "rollback"):
        from skyfold.sources.store import HistoryTable

        table = HistoryTable(spark, f"{args.root}/history")
        if args.command == "rollback":
            table.rollback(_clock(args.before))
            print(f"HISTORY rows: {table.read().count()}")
            return 0
        columns = "load_date date, filename string, column_name string, text string, value string"
        given = spark.read.csv(args.corrections, header=True, schema=columns) if args.corrections else None
        table.correct_queue(given).show(1000, truncate=False)
        return 0
    jobs = _jobs()
    if args.name not in jobs:
        print(f"unknown job {args.name!r}; jobs: {', '.join(sorted(jobs))}", file=sys.stderr)
        return 2
    result = jobs[args.name](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
