"""Registry of built-in queries, which take a session and data directory and return a DataFrame."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "plans",
    "models",
    "quality",
    "analytics",
    "learning",
    "streaming",
)

# Parsers for command-line values, keyed by the parameter's type annotation.
_PARAMETER_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    str | None: str,
}


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = import_module(f"claimflow.{package}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }


def get_configurable_parameters(query: Query) -> dict[str, inspect.Parameter]:
    """Return the query parameters that can be parsed from strings, such as the report date."""
    parameters = inspect.signature(query).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.annotation in _PARAMETER_PARSERS
    }


def parse_query_arguments(query: Query, raw_args: Mapping[str, str]) -> dict:
    """Parse string values into typed keyword arguments for a query."""
    parameters = get_configurable_parameters(query)
    if unknown := sorted(raw_args.keys() - parameters.keys()):
        raise ValueError(
            f"{query.__name__} takes {list(parameters)}, but not {unknown}"
        )
    return {
        name: _PARAMETER_PARSERS[parameters[name].annotation](value)
        for name, value in raw_args.items()
    }
