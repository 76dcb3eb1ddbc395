"""Command line: run a job or a warehouse refresh with ``spark-submit`` or ``python -m quarry``.

    python -m quarry list
    python -m quarry run report_customers /data/extracts --output /data/out/report_customers
    python -m quarry refresh /data/source_files /data/warehouse --as-of 2026-03-31
    python -m quarry incremental /data/landing_lines.parquet /data/warehouse
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from quarry import config, jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of source tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("folder")
    run.add_argument("--output", help="write the result here as Parquet (the folder must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    for name, text in [("refresh", "full refresh from CSV extracts"), ("incremental", "apply landing files")]:
        p = sub.add_parser(name, help=text)
        p.add_argument("source", help="extracts folder" if name == "refresh" else "landing_lines Parquet path")
        p.add_argument("root", help="warehouse root folder on shared storage")
        p.add_argument("--as-of", type=dt.date.fromisoformat, default=config.AS_OF)
        p.add_argument("--load-ts", type=dt.datetime.fromisoformat, default=config.LOAD_TS)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = SparkSession.builder.appName(f"quarry-{args.command}").getOrCreate()
    if args.command == "run":
        result = getattr(jobs, args.job)(spark, args.folder)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return

    from quarry.plans import warehouse

    layout = warehouse.Layout(args.root)
    if args.command == "refresh":
        counts = warehouse.refresh_warehouse(spark, args.source, layout, args.as_of, args.load_ts)
    else:
        lines = spark.read.parquet(args.source)
        counts = warehouse.incremental_refresh(spark, layout, lines, args.as_of, args.load_ts)
    counts.show(100, truncate=False)


if __name__ == "__main__":
    main()
