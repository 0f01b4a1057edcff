"""Query discovery: find the public functions that take `(spark, data_dir)` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from promolake import analytics, models, plans, quality, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    queries = {}
    for package in (plans, quality, streaming, analytics, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            queries.update(
                {name: member for name, member in members.items() if _is_query(member)}
            )
    return queries


def get_query_parameters(query: Query) -> dict[str, object]:
    """Return a query's parameters after `spark` and `data_dir`, mapped to their defaults."""
    _, _, *extra_parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in extra_parameters}


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
