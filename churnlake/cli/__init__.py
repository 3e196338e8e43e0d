"""Command-line interface with one subcommand per job. Exits with status 1 if the job fails."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import SparkSession

from churnlake.cli import loads, maintenance, models, reports, streams
from churnlake.cli.options import SESSION_OPTIONS
from churnlake.errors import LakeError
from churnlake.session import start_session

log = logging.getLogger("churnlake")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "churnlake", description="Jobs of the customer-churn lake."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (loads, maintenance, reports, models, streams):
        for job, options, epilog in module.command.registered:
            subparser = subparsers.add_parser(
                job.__name__.replace("_", "-"),
                help=job.__doc__.splitlines()[0],
                description=inspect.getdoc(job),
                epilog=epilog,
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            subparser.set_defaults(job=job)
            for option in (*options, *SESSION_OPTIONS):
                subparser.add_argument(option.name, **option.settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status. A caller-provided SparkSession is not stopped."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    app_name = f"churnlake {args.command}"
    spark_conf = dict(args.conf)
    if args.hive:
        spark_conf["spark.sql.catalogImplementation"] = "hive"
    try:
        with (
            nullcontext(spark) if spark else start_session(app_name, spark_conf)
        ) as session:
            args.job(session, args)
    except LakeError as exc:
        log.error("%s failed: %s", args.command, exc)
        return 1
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    log.info("%s finished", args.command)
    return 0
