"""Commands that run predefined queries by name."""

import inspect
import json
from argparse import Namespace
from collections.abc import Callable
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from churnlake.cli.options import (
    EXPORT_OPTION,
    LAKE_OPTIONS,
    OUTPUT_OPTIONS,
    SOURCE_OPTION,
    STORE_OPTIONS,
    UPDATES,
    CommandRegistry,
    Option,
    write_or_show,
    get_lake,
    get_explicit_store,
    pairs,
)
from churnlake.errors import LakeError
from churnlake.plans.lake import drop_scratch_lakes
from churnlake.plans.lake_data import LakeData
from churnlake.sources.dataset import DatasetOrPath

Query = Callable[..., DataFrame]

command = CommandRegistry()


def discover_queries(*packages: str) -> dict[str, Query]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [import_module(f"churnlake.{package}.queries") for package in packages]
    return {
        name: query_fn
        for module in modules
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def _format_query_list(queries: dict[str, Query]) -> str:
    return "\n".join(
        f"{name}\n  {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in queries.items()
    )


REPORTS = discover_queries("quality", "incremental", "analytics", "models")
QUERIES = {**discover_queries("plans"), **REPORTS, **discover_queries("streaming")}

_PARAMETERS = pairs("--set", "a parameter of the query; write a list as JSON")


@command(
    Option(
        "name", choices=list(REPORTS), metavar="NAME", help="one of those listed below"
    ),
    *LAKE_OPTIONS,
    SOURCE_OPTION.optional(),
    UPDATES.optional(),
    EXPORT_OPTION.optional(),
    Option("--schemas", help="file, folder or glob of Avro record schemas"),
    *STORE_OPTIONS,
    _PARAMETERS,
    *OUTPUT_OPTIONS,
    epilog=_format_query_list(REPORTS),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a read-only report against a lake's stored tables."""
    lake = get_lake(spark, args)
    store = get_explicit_store(spark, args)
    data = LakeData(lake, args.source, args.updates, args.schemas, args.export, store)
    _run_query(spark, data, args)


@command(
    Option(
        "name", choices=list(QUERIES), metavar="NAME", help="one of those listed below"
    ),
    Option("--data-dir", required=True, help="folder with the input tables as Parquet"),
    _PARAMETERS,
    *OUTPUT_OPTIONS,
    epilog=_format_query_list(QUERIES),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run any job or report against a data directory, using scratch storage."""
    _run_query(spark, args.data_dir, args)


def _run_query(spark: SparkSession, data: DatasetOrPath, args: Namespace) -> None:
    query_fn = QUERIES[args.name]
    try:
        write_or_show(
            query_fn(spark, data, **_parse_query_parameters(query_fn, args)), args
        )
    finally:
        drop_scratch_lakes(spark)


def _parse_query_parameters(query_fn: Query, args: Namespace) -> dict[str, object]:
    """Parse each `--set` value according to the type of the parameter's default."""
    params = inspect.signature(query_fn).parameters.values()
    defaults = {
        param.name: param.default
        for param in params
        if param.default is not param.empty
    }
    values = {}
    for name, text in args.set:
        if name not in defaults:
            raise LakeError(
                f"{args.name} has no parameter {name}; it has {list(defaults)}"
            )
        if isinstance(defaults[name], datetime):
            values[name] = datetime.fromisoformat(text)
        else:
            values[name] = (
                text if isinstance(defaults[name], str | None) else json.loads(text)
            )
    return values
