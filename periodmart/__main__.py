"""Command line: run the warehouse chain for one period or a range of periods.

    spark-submit -m periodmart --data-dir /data/tables --warehouse hdfs:///wh \\
        --first 20190301 --last 20190331

Periods run one after another, each through landing load, keyed and keyless
detail loads, dimension, history and mart (see ``plans.load_jobs.run_period``).
Rerunning a period is safe. Scheduling across days is left to the caller.
"""

from __future__ import annotations

import argparse

from periodmart.functions.periods import check_day_label, day_labels
from periodmart.plans.load_jobs import run_period
from periodmart.plans.warehouse import Warehouse
from periodmart.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="periodmart", description=__doc__.split("\n")[0])
    parser.add_argument("--data-dir", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--warehouse", required=True, help="shared root folder of the warehouse tables")
    parser.add_argument("--first", required=True, help="first period, yyyyMMdd")
    parser.add_argument("--last", help="last period, yyyyMMdd (default: the first)")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session_from_submit()
    wh = Warehouse(spark, args.warehouse)
    for period in day_labels(check_day_label(args.first), check_day_label(args.last or args.first)):
        for row in run_period(spark, wh, args.data_dir, period).collect():
            print(row["period"], row["step"], row["target"], row["row_count"], flush=True)


def build_session_from_submit():
    """The session configured by spark-submit (master and resources from it)."""
    from pyspark.sql import SparkSession

    return (SparkSession.builder.appName("periodmart")
            .config("spark.sql.session.timeZone", "UTC").getOrCreate())


if __name__ == "__main__":
    main()
