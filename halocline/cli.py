"""Command-line interface: `python -m halocline sync | run | jobs`."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Sequence
from netrc import netrc

from pyspark.sql import SparkSession

from halocline.loading.backfill import DEFAULT_BUCKETS_PER_LOAD
from halocline.operators.buckets import DEFAULT_BUCKET_SIZE
from halocline.plans.catalog import discover_jobs
from halocline.session import build_session
from halocline.sources.documents import DocumentDatabase
from halocline.sources.feeds import Feed, TableFeed
from halocline.sources.remote import RemoteFeed
from halocline.sources.transport import ConnectionConfig
from halocline.sync import synchronise

# The database URI contains a password, so it is not accepted as a command-line argument.
DATABASE_URI_ENV_VAR = "HALOCLINE_MONGODB_URI"


class UsageError(Exception):
    """Raised when command-line options are missing or incompatible."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, creating a Spark session if one is needed and `spark` is not given."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options, spark)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halocline", description="Ocean-float profiles on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    sync_parser = subparsers.add_parser(
        "sync", help="catch a store up, then follow the weekly listings"
    )
    sync_parser.set_defaults(command=_sync)
    source_group = sync_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", metavar="FOLDER", help="load from landed tables"
    )
    source_group.add_argument(
        "--global-index", metavar="URL", nargs="+", help="load from live listings"
    )
    sync_parser.add_argument(
        "--weekly-index", metavar="URL", nargs="+", default=[], help="what to poll"
    )
    sync_parser.add_argument("--store", metavar="FOLDER", required=True)
    sync_parser.add_argument("--checkpoint", metavar="FOLDER", required=True)
    sync_parser.add_argument(
        "--every", metavar="INTERVAL", help='keep polling, for example every "1 day"'
    )
    sync_parser.add_argument(
        "--root", metavar="URL", help="a mirror that replaces the listings' root"
    )
    sync_parser.add_argument("--bucket-size", type=int, default=DEFAULT_BUCKET_SIZE)
    sync_parser.add_argument(
        "--buckets-per-load",
        type=int,
        default=DEFAULT_BUCKETS_PER_LOAD,
        help="buckets between two checkpoints",
    )
    sync_parser.add_argument(
        "--retry-skipped", action="store_true", help="first retry skipped files"
    )
    sync_parser.add_argument(
        "--connections", type=int, help="the number of parallel downloads"
    )
    sync_parser.add_argument(
        "--netrc", metavar="FILE", help="FTP logins; the default is anonymous"
    )
    sync_parser.add_argument(
        "--mongodb",
        nargs=2,
        metavar=("DATABASE", "COLLECTION"),
        help=f"also send the profiles to the server in ${DATABASE_URI_ENV_VAR}",
    )

    run_parser = subparsers.add_parser("run", help="run one ready-made job")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.add_argument("--tables", metavar="FOLDER", required=True)
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="where a job that writes keeps its tables"
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result instead of showing it"
    )
    run_parser.add_argument("--format", default="parquet", help="the format for --save")

    jobs_parser = subparsers.add_parser(
        "jobs", help="list the ready-made jobs, or describe one"
    )
    jobs_parser.set_defaults(command=_list_jobs)
    jobs_parser.add_argument("job", nargs="?", choices=discover_jobs(), metavar="JOB")
    return parser


def _sync(options: argparse.Namespace, spark: SparkSession | None) -> None:
    if options.tables and options.weekly_index:
        raise UsageError("--weekly-index goes with --global-index, not with --tables")
    database = None
    if options.mongodb:
        if not (uri := os.environ.get(DATABASE_URI_ENV_VAR)):
            raise UsageError(
                f"--mongodb needs the environment variable {DATABASE_URI_ENV_VAR}"
            )
        database = DocumentDatabase.mongodb(uri, *options.mongodb)
    spark = spark or build_session()
    store = synchronise(
        spark,
        _create_feed(options, spark),
        options.store,
        options.checkpoint,
        interval=options.every,
        bucket_size=options.bucket_size,
        buckets_per_load=options.buckets_per_load,
        database=database,
        retry_skipped=options.retry_skipped,
    )
    print(f"The store is loaded up to {store.progress}.")


def _create_feed(options: argparse.Namespace, spark: SparkSession) -> Feed:
    if options.tables:
        return TableFeed(spark, options.tables, options.root)
    hosts = netrc(options.netrc).hosts if options.netrc else {}
    connection_config = ConnectionConfig(
        {host: (user, password) for host, (user, _, password) in hosts.items()}
    )
    index_urls = options.global_index, options.weekly_index
    return RemoteFeed(
        spark, *index_urls, connection_config, options.root, options.connections
    )


def _run_job(options: argparse.Namespace, spark: SparkSession | None) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = {"output": options.output} if options.output else {}
    if options.output and "output" not in inspect.signature(job).parameters:
        raise UsageError(
            f"{options.job} writes no tables of its own; use --save for its result"
        )
    result_df = job(spark or build_session(), options.tables, **job_kwargs)
    if options.save:
        result_df.write.save(options.save, options.format)
    else:
        result_df.show()


def _list_jobs(options: argparse.Namespace, spark: SparkSession | None) -> None:
    if not options.job:
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    job = discover_jobs()[options.job]
    print(inspect.getdoc(job))
    if job.__kwdefaults__:
        print(f"\nOptions in Python: {', '.join(job.__kwdefaults__)}")
