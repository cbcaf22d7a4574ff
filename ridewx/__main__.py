"""Command line: run one job over a tables folder, or keep the weather stream running.

    python -m ridewx list
    python -m ridewx run JOB TABLES_DIR [--out DIR] [--save DIR] [--show N]
    python -m ridewx stream-weather LANDING_DIR TABLE_DIR CHECKPOINT_DIR [--json-files]

With spark-submit, pass the module file and the same arguments.
"""

from __future__ import annotations

import argparse
import sys

from ridewx.plans.catalog import ALL_JOBS, STORING_JOBS
from ridewx.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen job or stream."""
    parser = argparse.ArgumentParser(prog="ridewx")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(ALL_JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--out", help="folder for the tables a storing job writes")
    run.add_argument("--save", help="write the job's result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--master", default=None)
    stream = sub.add_parser("stream-weather", help="append landed poll files to the weather table until stopped")
    stream.add_argument("landing_dir")
    stream.add_argument("table_dir")
    stream.add_argument("checkpoint_dir")
    stream.add_argument("--json-files", action="store_true", help="the landing folder holds raw *.json files")
    stream.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(ALL_JOBS)))
        return 0
    spark = build_session(args.master)
    if args.command == "run":
        job = ALL_JOBS[args.job]
        df = job(spark, args.tables_dir, out=args.out) if args.job in STORING_JOBS else job(spark, args.tables_dir)
        if args.save:
            df.write.mode("overwrite").parquet(args.save)
        if args.show:
            df.show(args.show, truncate=False)
        return 0
    from ridewx.sources.weather_docs import stream_landed_json_files, stream_weather_docs
    from ridewx.streaming.weather import start_weather_stream
    docs = (stream_landed_json_files(spark, args.landing_dir) if args.json_files
            else stream_weather_docs(spark, args.landing_dir))
    start_weather_stream(docs, args.table_dir, args.checkpoint_dir).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
