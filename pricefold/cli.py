"""Command-line entry points for the batch and streaming jobs (``python -m pricefold <job> ...``).

Each job takes storage locations and, where it loads a database, JDBC
connection settings; it builds (or reuses) a session with the library's
settings and prints one line per written output.  Submit it with
``spark-submit`` on a cluster; the session's own master and checkpoint
settings are used as given.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from pricefold.plans import pipelines
from pricefold.schema import RAW_QUOTE_COLUMNS
from pricefold.session import build_session
from pricefold.sources.archives import read_archive_files, stream_archive_files
from pricefold.sources.csv import read_quote_csv
from pricefold.sources.files import read_dataset
from pricefold.streaming import jobs as streams


def _raw_quotes(spark: SparkSession, location: str, fmt: str, csv_options: dict[str, str]) -> DataFrame:
    if fmt == "csv":
        return read_quote_csv(spark, location, csv_options)
    if fmt == "parquet":
        df = read_dataset(spark, location)
        return df.select(*[c for c in RAW_QUOTE_COLUMNS if c in df.columns])
    raise ValueError(f"unknown input format {fmt!r}")


def _connection(args) -> dict[str, str]:
    props = {}
    if args.user:
        props["user"] = args.user
    if args.password:
        props["password"] = args.password
    if args.driver:
        props["driver"] = args.driver
    return props


def _csv_options(args) -> dict[str, str]:
    return dict(option.split("=", 1) for option in args.csv_option)


def _print(df: DataFrame) -> None:
    for row in df.collect():
        print("\t".join("" if v is None else str(v) for v in row))


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pricefold", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    def csv(sp):
        sp.add_argument("--csv-option", action="append", default=[], metavar="NAME=VALUE",
                        help="option for Spark's CSV reader; may be given several times")

    t = sub.add_parser("transform", help="raw quotes -> cleaned, master and rollup datasets")
    t.add_argument("input")
    t.add_argument("output")
    t.add_argument("--format", choices=["csv", "parquet"], default="csv")
    csv(t)

    a = sub.add_parser("archives", help="zip archives in storage -> staged datasets")
    a.add_argument("input")
    a.add_argument("output")
    csv(a)

    def db(sp):
        sp.add_argument("url", help="JDBC URL of the target database")
        sp.add_argument("--user")
        sp.add_argument("--password")
        sp.add_argument("--driver")
        sp.add_argument("--table-prefix", default="")
        sp.add_argument("--connections", type=int, help="most connections open at a time")
        sp.add_argument("--batch-size", type=int, default=10_000, help="rows sent at a time")
        sp.add_argument("--nan-as-null", action="store_true",
                        help="load NaN prices as null, for databases that cannot store NaN")

    pub = sub.add_parser("publish", help="staged datasets -> database tables")
    pub.add_argument("staged")
    db(pub)

    r = sub.add_parser("reports", help="master + keywords -> report tables")
    r.add_argument("master")
    r.add_argument("output")
    r.add_argument("--keywords", required=True, help="Parquet dataset with a keyword column")

    si = sub.add_parser("stream-archives",
                        help="append parsed rows of newly landed archives to a Parquet sink")
    si.add_argument("landing")
    si.add_argument("sink")
    si.add_argument("checkpoint")
    si.add_argument("--continuous", action="store_true",
                    help="keep running instead of stopping once the landed files are done")

    sm = sub.add_parser("stream-master",
                        help="keep master (and its rollups) current from landed quote files")
    sm.add_argument("landing")
    sm.add_argument("master")
    sm.add_argument("checkpoint")
    sm.add_argument("--rollups", help="folder for the daily and yearly rollups")
    sm.add_argument("--archives", action="store_true",
                    help="the landing folder holds zip archives rather than Parquet quotes")
    sm.add_argument("--continuous", action="store_true")

    e = sub.add_parser("refresh", help="archives -> staged datasets, database tables, reports")
    e.add_argument("archives")
    e.add_argument("staged")
    e.add_argument("reports")
    e.add_argument("--keywords", required=True, help="Parquet dataset with a keyword column")
    csv(e)
    db(e)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or build_session(f"pricefold-{args.job}")
    if args.job == "transform":
        pipelines.run_transform(spark, _raw_quotes(spark, args.input, args.format, _csv_options(args)), args.output)
        _print(pipelines.staged_status(spark, args.output))
    elif args.job == "archives":
        pipelines.run_archive_transform(spark, read_archive_files(spark, args.input), args.output,
                                        _csv_options(args))
        _print(pipelines.staged_status(spark, args.output))
    elif args.job == "publish":
        _print(pipelines.run_publish(spark, args.staged, args.url, _connection(args),
                                     args.table_prefix, args.nan_as_null, args.connections,
                                     args.batch_size))
    elif args.job == "reports":
        _print(pipelines.run_reports(spark, read_dataset(spark, args.master),
                                     read_dataset(spark, args.keywords), args.output))
    elif args.job == "stream-archives":
        query = streams.ingest_archives(stream_archive_files(spark, args.landing), args.sink,
                                        args.checkpoint, once=not args.continuous)
        query.awaitTermination()
    elif args.job == "stream-master":
        once = not args.continuous
        if args.archives:
            query = streams.maintain_master_from_archives(
                spark, stream_archive_files(spark, args.landing), args.master, args.checkpoint,
                once=once)
        else:
            query = streams.maintain_master(
                spark, streams.stream_quote_files(spark, args.landing), args.master,
                args.checkpoint, args.rollups, once=once)
        query.awaitTermination()
    elif args.job == "refresh":
        _print(pipelines.run_refresh(spark, read_archive_files(spark, args.archives),
                                     read_dataset(spark, args.keywords), args.staged, args.reports,
                                     args.url, _connection(args), args.table_prefix,
                                     args.nan_as_null, _csv_options(args), args.connections,
                                     args.batch_size))
    return 0


if __name__ == "__main__":
    sys.exit(main())
