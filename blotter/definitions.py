"""Reference SQL definitions that the tests compare the Spark implementations against.

Each definition is a single DuckDB query in a ``sql`` folder next to the code it describes, written for clarity
rather than speed. A ``-- uses: a, b`` line declares the other definitions it depends on, which are included as
CTEs. ``a of b`` declares the CTE ``a_of_b``: definition ``a`` evaluated with ``b`` in place of ``crimes``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_DIRS = sorted(Path(__file__).parent.glob("*/sql"))


def find_definition_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map each definition name to its SQL file."""
    return {
        file.stem: file
        for sql_dir in (*_SQL_DIRS, *extra_dirs)
        for file in sql_dir.glob("*.sql")
    }


def build_definition_sql(name: str, *extra_dirs: Path) -> str:
    """Build a single query for ``name`` with its dependencies as CTEs, so it reads only the source tables."""
    files = find_definition_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        definition, _, source = reference.partition(" of ")
        if source:
            add_cte(source)
            subquery = build_definition_sql(definition, *extra_dirs)
            ctes[f"{definition}_of_{source}"] = (
                f"WITH crimes AS (FROM {source})\nFROM ({subquery})\n"
            )
        elif definition not in ctes:
            sql = files[definition].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[definition] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nFROM {name}"
    )
