"""Query discovery and lookup by name."""

import importlib
import inspect
from collections.abc import Callable, Iterable
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "loading",
    "marts",
    "quality",
    "dashboard",
    "monitoring",
    "analytics",
    "modelling",
    "plans",
    "streaming",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in an area's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"matchlake.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


def get_description(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def get_parameter_types(query: Query) -> dict[str, type]:
    """Map each query parameter after the session and dataset directory to int, float or str."""
    parameter_types = {}
    for name, parameter in list(
        inspect.signature(query, eval_str=True).parameters.items()
    )[2:]:
        annotated_types = get_args(parameter.annotation) or [parameter.annotation]
        parameter_types[name] = next(
            (t for t in (int, float) if t in annotated_types), str
        )
    return parameter_types


def parse_arguments(query: Query, raw_args: Iterable[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into typed keyword arguments for a query."""
    parameter_types = get_parameter_types(query)
    kwargs = {}
    for name, _, value in (arg.partition("=") for arg in raw_args):
        if name not in parameter_types:
            valid_names = ", ".join(parameter_types) or "no parameter"
            raise ValueError(f"{query.__name__} takes {valid_names}, not {name}")
        kwargs[name] = parameter_types[name](value)
    return kwargs
