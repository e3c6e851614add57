"""Run one of the ready-made queries on a folder of Parquet input tables, or list them all."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from creditloom.session import build_session

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "drops",
    "cleaning",
    "features",
    "labels",
    "portfolio",
    "models",
    "monitoring",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Discover the public functions in the ``queries`` modules that return a DataFrame, keyed by name."""
    modules = (import_module(f"creditloom.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> int:
    queries = all_queries()
    parser = argparse.ArgumentParser(prog="creditloom-query", description=__doc__)
    parser.add_argument(
        "name",
        nargs="?",
        choices=queries,
        metavar="name",
        help="leave it out to list the queries",
    )
    parser.add_argument("--data-dir", help="the folder of the input tables")
    parser.add_argument(
        "--out",
        help="a new folder to write the result to as Parquet, instead of showing its start",
    )
    args = parser.parse_args(argv)

    if args.name is None:
        for name, query in queries.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    if not args.data_dir:
        parser.error("running a query needs --data-dir")
    result_df = queries[args.name](build_session(), args.data_dir)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
