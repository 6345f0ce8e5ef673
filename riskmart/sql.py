"""Reference DuckDB SQL for each job's expected output, written independently of the Spark code.

Each ``sql`` directory holds one statement per file, over the raw feeds. The tests compare job
output against them. A statement may select from another by its file name, and a directive such as
``-- using daily_snapshots as snapshots`` substitutes one dependency for another, both in that
statement and in its transitive dependencies.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- using (\w+) as (\w+)$", re.MULTILINE)


def build_statement(name: str, substitutions: Mapping[str, str] | None = None) -> str:
    """Return the named SQL statement with its dependencies inlined as CTEs."""
    sql = _SQL_FILES[name].read_text()
    substitutions = {
        **(substitutions or {}),
        **{old: new for new, old in _SUBSTITUTION_PATTERN.findall(sql)},
    }
    ctes = [
        f"{table} AS ({build_statement(substitutions.get(table, table), substitutions)})"
        for table in dict.fromkeys(_TABLE_REFERENCE_PATTERN.findall(sql))
        if table in _SQL_FILES
    ]
    return f"WITH {', '.join(ctes)} SELECT * FROM (\n{sql})" if ctes else sql
