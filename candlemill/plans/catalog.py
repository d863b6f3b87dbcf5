"""Discovery of named queries and their SQL definitions."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    subpackages = sorted(path.parent.name for path in _PLANS_DIR.glob("*/queries.py"))
    modules = [
        importlib.import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained SQL statement over the input tables for each query with a matching ``.sql`` file.

    A file declares its dependencies in a ``-- Uses: a, b AS c`` line. They are inlined in that order as common table
    expressions (CTEs), each named after its file or its ``AS`` alias.
    """
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _PLANS_DIR.glob("*/*.sql")
    }

    def resolve_ctes(reference: str) -> dict[str, str]:
        stem, _, alias = reference.partition(" AS ")
        dep_ctes = (
            resolve_ctes(dep)
            for line in _USES_PATTERN.findall(sql_by_name[stem])
            for dep in line.split(", ")
        )
        return {name: sql for ctes in dep_ctes for name, sql in ctes.items()} | {
            alias or stem: sql_by_name[stem]
        }

    def build_statement(query_name: str) -> str:
        cte_sql = ",\n".join(
            f"{name} AS (\n{sql})" for name, sql in resolve_ctes(query_name).items()
        )
        return f"WITH {cte_sql}\nSELECT * FROM {query_name}"

    return {
        name: build_statement(name)
        for name in discover_queries()
        if name in sql_by_name
    }
