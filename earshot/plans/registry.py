"""Registry for looking up queries and their SQL equivalents by name."""

import importlib
import importlib.util
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "audits",
    "splits",
    "ratings",
    "popularity",
    "list_pairs",
    "submissions",
    "imported_model",
    "warp",
    "deliveries",
    "estimates",
    "streams",
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Map each query's name to its function. Every public function defined in a query module is a query."""
    modules = [
        importlib.import_module(f"{__package__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB statement for a query, or None if it has no SQL equivalent."""
    sql_module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(
        importlib.import_module(sql_module_name), query.__name__.upper(), None
    )
