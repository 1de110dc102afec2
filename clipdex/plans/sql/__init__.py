"""Reference implementations of the exact queries, in DuckDB SQL over the input tables.

The statements favour readability over speed, and the tests compare the Spark queries against them.
A file can reference other files as tables by declaring them in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` from this package as a self-contained statement."""
    return expand_dependencies(_read_sql_file(name))


def expand_dependencies(sql: str) -> str:
    """Prepend the statement's direct and transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for line in _USES_PATTERN.findall(text):
            for name in line.split(", "):
                if name not in ctes:
                    collect_dependencies(_read_sql_file(name))
                    ctes[name] = _read_sql_file(name)

    collect_dependencies(sql)
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})" for name, text in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
