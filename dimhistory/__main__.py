"""Command line: run a refresh, a backfill or a migration.

    python -m dimhistory refresh-csv  WORK_DIR [--run-date YYYY-MM-DD]
    python -m dimhistory refresh-jdbc WORK_DIR --url URL --table TABLE [--driver CLASS] [--run-date ...]
    python -m dimhistory replay       WORK_DIR --state-dir DIR
    python -m dimhistory migrate      CSV_DIR --url URL --table TABLE [--driver CLASS]

On a cluster, ship the package with ``spark-submit --py-files dimhistory.zip
dimhistory/__main__.py <command> ...``; the session takes its settings
(master, ``spark.checkpoint.dir``) from spark-submit.  Without ``--run-date``
the run date is today's date.

JDBC credentials are read from the environment variables DIMHISTORY_JDBC_USER
and DIMHISTORY_JDBC_PASSWORD, never from the command line.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from dimhistory.plans import jobs
from dimhistory.sources.extract_text import read_delivery_folder
from dimhistory.sources.history_io import Connection, read_history_csv


def _connection(args) -> Connection:
    props = {}
    if args.driver:
        props["driver"] = args.driver
    if os.environ.get("DIMHISTORY_JDBC_USER"):
        props["user"] = os.environ["DIMHISTORY_JDBC_USER"]
    if os.environ.get("DIMHISTORY_JDBC_PASSWORD"):
        props["password"] = os.environ["DIMHISTORY_JDBC_PASSWORD"]
    return Connection(args.url, args.table, props)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="dimhistory")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh-csv", "refresh-jdbc", "replay", "migrate"):
        p = sub.add_parser(name)
        p.add_argument("path", help="work folder (or the CSV history folder for migrate)")
        p.add_argument("--run-date", default=None)
        if name in ("refresh-jdbc", "migrate"):
            p.add_argument("--url", required=True)
            p.add_argument("--table", required=True)
            p.add_argument("--driver", default=None)
        if name == "replay":
            p.add_argument("--state-dir", required=True)
        if name in ("refresh-csv", "refresh-jdbc"):
            p.add_argument(
                "--single-line-extracts",
                action="store_true",
                help="the delivered files have no line breaks inside values, so large files may be split",
            )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"dimhistory {args.command}").getOrCreate()
    if args.command == "refresh-csv":
        out = jobs.refresh_csv(spark, args.path, args.run_date, multi_line=not args.single_line_extracts)
    elif args.command == "refresh-jdbc":
        out = jobs.refresh_jdbc(
            spark, args.path, _connection(args), args.run_date, multi_line=not args.single_line_extracts
        )
    elif args.command == "migrate":
        out = jobs.migrate_csv_to_jdbc(spark, args.path, _connection(args), args.run_date)
    else:
        deliveries = read_delivery_folder(spark, f"{args.path}/{jobs.EXTRACTS_FOLDER}")
        history = read_history_csv(spark, f"{args.path}/{jobs.HISTORY_FOLDER}")
        out, _ = jobs.replay(spark, deliveries, history, args.state_dir)
    print(f"{args.command}: {out.count()} history rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
