"""Command line: run the daily refresh, a backfill, or the report stream.

Examples::

    python -m dailyflash refresh --source-dir /data/oms --table direct.flash_report_item
    python -m dailyflash refresh --source-dir /data/oms --as-of "2026-11-25 17:30:00" --master "local[8]"
    python -m dailyflash refresh --database analytics --table direct.flash_report_item
    python -m dailyflash history --source-dir /data/oms --first 2026-11-16 --last 2026-11-30 --out /data/flash_history
    python -m dailyflash stream --source-dir /data/oms --table flash_report_item_live --checkpoint /shared/ck/flash
"""

from __future__ import annotations

import argparse

from .plans import jobs
from .session import build_session
from .sources.sinks import write_history
from .streaming.report_stream import flash_report_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dailyflash", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master, for local runs only")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="extra Spark setting, may be repeated")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="build the report for one run time and replace the target table")
    source = refresh.add_mutually_exclusive_group(required=True)
    source.add_argument("--source-dir", help="folder with the source tables as Parquet")
    source.add_argument("--database", help="catalog database with the source tables")
    refresh.add_argument("--as-of", help="UTC wall time of the run; default now")
    refresh.add_argument("--table", default="flash_report_item")
    refresh.add_argument("--root", help="folder for the table's versions; default under the warehouse")

    history = sub.add_parser("history", help="build the report of many windows and write it as Parquet")
    history.add_argument("--source-dir", required=True)
    history.add_argument("--first", help="first window closing date; with --last, default every window")
    history.add_argument("--last", help="last window closing date")
    history.add_argument("--out", required=True, help="output folder, partitioned by window_date")
    history.add_argument("--replace-windows", action="store_true",
                         help="replace only the windows built now in an existing output folder")

    stream = sub.add_parser("stream", help="keep the report table current from streamed order tables")
    stream.add_argument("--source-dir", required=True)
    stream.add_argument("--as-of", help="UTC wall time fixing the window; default now, or that of the checkpoint")
    stream.add_argument("--continuous", action="store_true", help="keep running instead of stopping after the files at hand")
    stream.add_argument("--table", default="flash_report_item_live")
    stream.add_argument("--checkpoint", help="checkpoint folder; resume by passing the same one")
    stream.add_argument("--files-per-trigger", type=int,
                        help="most new files of each order table per micro-batch, to catch up in bounded steps")

    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, **conf)
    if args.command == "refresh":
        job, place = (jobs.refresh_report_catalog, args.database) if args.database else (jobs.refresh_report, args.source_dir)
        table = job(spark, place, args.as_of, table=args.table, root=args.root)
        print(f"{args.table}: {table.count()} rows")
    elif args.command == "history":
        if (args.first is None) != (args.last is None):
            parser.error("give both --first and --last, or neither for every window that holds an order")
        dates = None if args.first is None else jobs.dates_between(args.first, args.last)
        report = jobs.flash_report_history(spark, args.source_dir, dates)
        write_history(report, args.out, replace_windows=args.replace_windows)
    else:
        table = flash_report_stream(spark, args.source_dir, args.as_of, table=args.table, checkpoint=args.checkpoint,
                                    files_per_trigger=args.files_per_trigger, available_now=not args.continuous)
        print(f"{args.table}: {table.count()} rows")


if __name__ == "__main__":
    main()
