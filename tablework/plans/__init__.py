"""Named queries, each of which runs one job end to end on a dataset and returns its result.

A query takes a session and the dataset directory. Any output is written to a new directory under
the session's shared directory, so the dataset is never modified. Queries that can be expressed in
plain SQL have an equivalent ``<name>.sql`` file alongside them, in the DuckDB dialect.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries by name, ordered by subpackage."""
    subpackages = (info.name for info in pkgutil.iter_modules(__path__) if info.ispkg)
    modules = (
        import_module(f"{__name__}.{subpackage}.queries") for subpackage in subpackages
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the SQL equivalent of ``query`` over the dataset's tables, or None if it has none."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return (
        _expand_shared_sql(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def _expand_shared_sql(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the CTEs in ``shared_sql/name.sql``."""

    def load_fragment(placeholder: re.Match) -> str:
        fragment = resources.files(__name__) / "shared_sql" / f"{placeholder[1]}.sql"
        return _expand_shared_sql(fragment.read_text("utf-8")).strip()

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, sql)
