"""Subcommand registration and shared CLI options."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from churnlake.errors import LakeError
from churnlake.plans.lake import Lake
from churnlake.sources.document_store import DocumentStore, open_store

Job = Callable[[SparkSession, Namespace], None]


class Option:
    """The arguments of one `add_argument` call."""

    def __init__(self, name: str, **settings: object):
        self.name = name
        self.settings = settings

    def optional(self) -> "Option":
        return Option(self.name, **{**self.settings, "required": False})


class CommandRegistry:
    """Decorator that registers a function as a subcommand, using its name and docstring."""

    def __init__(self) -> None:
        self.registered: list[tuple[Job, tuple[Option, ...], str]] = []

    def __call__(self, *options: Option, epilog: str = "") -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self.registered.append((job, options, epilog))
            return job

        return register


def pairs(name: str, description: str) -> Option:
    """Build a repeatable KEY=VALUE option."""

    def parse_key_value(text: str) -> tuple[str, str]:
        key, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
        return key, value

    return Option(
        name,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=description,
    )


SESSION_OPTIONS = (
    Option("--hive", action="store_true", help="use the Hive metastore as the catalog"),
    pairs("--conf", "a Spark setting"),
)
LAKE_OPTIONS = (
    Option(
        "--env", required=True, help="environment; its databases are named ENV_LAYER"
    ),
    Option("--user", required=True, help="the lake lies in BASE_PATH/USER/datalake"),
    Option("--base-path", required=True, help="folder or URI on shared storage"),
)
STORE_OPTIONS = (
    Option(
        "--store",
        default="json",
        help="json (the default), mongodb, or another data source",
    ),
    pairs("--store-option", "a setting of the store; a json store needs path=FOLDER"),
)
OUTPUT_OPTIONS = (
    Option(
        "--output",
        help="write the whole result to this new folder instead of showing it",
    ),
    Option(
        "--format", default="parquet", help="file format of --output (default: parquet)"
    ),
    Option(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to show (default: 50)",
    ),
)
SOURCE_OPTION = Option(
    "--source", required=True, help="file, folder or glob of customer files"
)
UPDATES = Option(
    "--updates", required=True, help="folder of Parquet files with customer updates"
)
EXPORT_OPTION = Option(
    "--export", required=True, help="file, folder or glob of exported CSV"
)
MODEL_OPTION = Option(
    "--model", help="folder of saved models (default: the lake's own)"
)


def get_lake(spark: SparkSession, args: Namespace) -> Lake:
    if not (args.env and args.user and args.base_path):
        raise LakeError("a lake is named by --env, --user and --base-path together")
    return Lake(spark, args.env, args.user, args.base_path)


def get_store(spark: SparkSession, args: Namespace) -> DocumentStore:
    return open_store(spark, args.store, dict(args.store_option))


def get_explicit_store(spark: SparkSession, args: Namespace) -> DocumentStore | None:
    """Return the store configured on the command line, or None to use the job's default."""
    return get_store(spark, args) if args.store_option or args.store != "json" else None


def get_model_folder(lake: Lake, args: Namespace) -> str:
    return args.model or lake.folder("model")


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write or show a DataFrame according to the `OUTPUT_OPTIONS` arguments."""
    if args.output:
        df.write.format(args.format).save(args.output, header="true")
    else:
        df.show(args.show, truncate=60)
