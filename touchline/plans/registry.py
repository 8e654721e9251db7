"""Registry of named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "publishing",
    "matches",
    "tables",
    "form",
    "head_to_head",
    "schedule",
    "history",
    "ratings",
    "sheets",
    "responses",
    "catalogue",
    "quality",
    "live",
    "steps.files",
    "steps.shaping",
    "steps.measures",
    "steps.ordering",
    "steps.values",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of the topic modules, keyed by name in definition order."""
    modules = (import_module(f"{__package__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs in ``sql/shared.sql``, such as ``games`` and ``team_games``, to a SQL statement."""
    shared_ctes = (files(__package__) / "sql" / "shared.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{statement}\n)"


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the input tables, or None if it has no SQL equivalent."""
    package, _, module = query.__module__.rpartition(".")
    if not package:
        return None
    sql_file = files(package) / "sql" / module / f"{query.__name__}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
