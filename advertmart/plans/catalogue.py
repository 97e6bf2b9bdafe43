"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from advertmart.plans import (
    dimensions,
    estimates,
    extraction,
    lifecycle,
    loads,
    market,
    postings,
    quality,
    redesigns,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    extraction,
    postings,
    dimensions,
    loads,
    redesigns,
    upkeep,
    market,
    lifecycle,
    quality,
    estimates,
)


def _discover_queries(module: ModuleType) -> Iterator[Query]:
    """Yield the public functions defined in ``module`` that take ``(spark, data_dir)`` first."""
    for name, function in vars(module).items():
        is_module_function = (
            inspect.isfunction(function) and inspect.getmodule(function) is module
        )
        if is_module_function and not name.startswith("_"):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                yield function


QUERIES = {
    query.__name__: query for module in _MODULES for query in _discover_queries(module)
}


def get_sql_statement(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
