"""Registry of the queries that the command line can run by name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date

from daybook.queries import (
    analytics,
    ingestion,
    loads,
    models,
    monitoring,
    serving,
    storage,
    streams,
    universe,
    validation,
)

_LOAD_MODULES = loads, ingestion, validation, universe, storage, streams
_READ_MODULES = serving, monitoring, analytics, models
_ARGUMENT_PARSERS = {date: date.fromisoformat, int: int, float: float}


def _is_query(function: Callable) -> bool:
    """Return whether a function is public and requires exactly `spark` and `data_dir`."""
    required_params = [
        parameter.name
        for parameter in inspect.signature(function).parameters.values()
        if parameter.default is parameter.empty
        and parameter.kind is not parameter.VAR_KEYWORD
    ]
    return required_params == [
        "spark",
        "data_dir",
    ] and not function.__name__.startswith("_")


QUERIES = {
    name: function
    for module in (*_LOAD_MODULES, *_READ_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if _is_query(function)
}


def parse_arguments(query: Callable, raw_args: Mapping[str, str]) -> dict:
    """Convert string keyword arguments to the types in the query's annotations.

    Dates are required: a query's default date range would silently omit a live store's new days.
    """
    annotations = inspect.get_annotations(query)
    if missing := [
        name
        for name, arg_type in annotations.items()
        if arg_type is date and name not in raw_args
    ]:
        raise ValueError(
            f"{query.__name__} needs these dates as parameters: {', '.join(missing)}"
        )
    return {
        name: _ARGUMENT_PARSERS.get(annotations.get(name), str)(value)
        for name, value in raw_args.items()
    }
