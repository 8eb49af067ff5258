"""Command line.

``python -m reelhouse list``; ``run JOB --root DIR``; ``load --root DIR --warehouse DIR``;
``scan --warehouse DIR --reports DIR`` (exit status 2 when a check fails);
``stream {loads,new-videos,latest-stats,daily-views} --landing DIR --out DIR --checkpoint DIR``.
"""

from __future__ import annotations

import argparse
import sys

from reelhouse.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over the tables under --root")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result as Parquet here instead of printing")
    run.add_argument("--master", help="Spark master (default: from spark-submit)")
    scan = sub.add_parser("scan", help="run the 54 checks on a loaded warehouse; exit 2 on failure")
    scan.add_argument("--warehouse", required=True, help="warehouse root written by a load")
    scan.add_argument("--reports", required=True, help="folder for timestamped reports")
    scan.add_argument("--now", help="check time (ISO); default: midnight after the last load")
    scan.add_argument("--master")
    load = sub.add_parser("load", help="apply snapshot tables under --root to a warehouse")
    load.add_argument("--root", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--mode", choices=["archive", "latest"], default="archive")
    load.add_argument("--master")
    stream = sub.add_parser("stream", help="process every landed snapshot file, then stop")
    stream.add_argument("kind", choices=["loads", "new-videos", "latest-stats", "daily-views"])
    stream.add_argument("--landing", required=True, help="archive folder the extractor writes")
    stream.add_argument("--out", required=True, help="warehouse or state root")
    stream.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    stream.add_argument("--files-per-batch", type=int, default=16)
    stream.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    from reelhouse.session import build_session
    spark = build_session(args.master)
    if args.command == "scan":
        from reelhouse.plans.pipeline_jobs import scan_warehouse
        _, summary = scan_warehouse(spark, args.warehouse, args.reports, args.now)
        print(summary)
        return summary["exit_code"]
    if args.command == "stream":
        from reelhouse.streaming import jobs as streams
        run_stream = {"loads": streams.stream_snapshot_loads,
                      "new-videos": streams.stream_new_videos,
                      "latest-stats": streams.stream_latest_video_stats,
                      "daily-views": streams.stream_daily_channel_views}[args.kind]
        result = run_stream(spark, args.landing, args.out, args.checkpoint,
                            max_files_per_trigger=args.files_per_batch)
        result.show(20, truncate=False)
        return 0
    if args.command == "load":
        from reelhouse.plans.load import apply_snapshots
        from reelhouse.sources.tables import read_table
        run_no = apply_snapshots(spark, read_table(spark, args.root, "snapshot_files"),
                                 read_table(spark, args.root, "snapshot_entries"),
                                 args.warehouse, args.mode)
        print(f"committed run {run_no}")
        return 0
    df = JOBS[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
