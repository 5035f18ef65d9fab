"""Command line: ``python -m footfall attribution TABLES_DIR`` or ``python -m footfall campaigns [CSV_PATH]``.

Meant for ``spark-submit``: the session (master, resources, shuffle
partitions, ``spark.checkpoint.dir``) comes from the submit configuration.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from footfall.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="footfall")
    sub = parser.add_subparsers(dest="job", required=True)
    att = sub.add_parser("attribution", help="attribute store visits to ad clicks and report per chain")
    att.add_argument("tables_dir", help="folder with ad_clicks, store_visits and campaign_ref Parquet tables")
    att.add_argument("--max-hours", type=float, default=72.0)
    cmp = sub.add_parser("campaigns", help="clean the campaign performance CSV feed")
    cmp.add_argument("input_path", nargs="?", default=jobs.DEFAULT_CAMPAIGN_CSV)
    cmp.add_argument("--single-line", action="store_true", help="no field holds a line break: split large files among tasks")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"footfall-{args.job}").getOrCreate()
    try:
        if args.job == "attribution":
            jobs.attribution_job(spark, args.tables_dir, args.max_hours)
        else:
            jobs.campaign_job(spark, args.input_path, multi_line=not args.single_line)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
