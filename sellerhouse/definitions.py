"""Reference SQL definitions of the query results.

Each ``<name>.sql`` file is stored next to its query's code and defines the expected result in
DuckDB SQL, written for clarity rather than scale. The tests compare the Spark jobs against them.
A file declares its dependencies with a line such as ``-- uses: fact_orders, fact_reviews``.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_SQL_FILES)


def load_definition(name: str) -> str:
    """Return a self-contained statement that computes the named result from the input tables."""
    return prepend_dependency_ctes(_text(name))


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    dependencies = dict.fromkeys(_iter_dependencies(statement))
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{_text(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _iter_dependencies(statement: str) -> Iterator[str]:
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            yield from _iter_dependencies(_text(name))
            yield name


def _text(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
