"""Independent reference implementations of the named queries in DuckDB SQL.

Each file in `sql/` holds one `SELECT` and is named after its result. It can reference the input
tables and, by name, the results of other files.
"""

import re
from pathlib import Path

from pagetide.functions.tokens import ENGLISH_STOP_WORDS

SQL_FOLDER = Path(__file__).parent / "sql"


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by name, with their dependencies included as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in (SQL_FOLDER, *extra_folders)
        for path in sorted(folder.glob("*.sql"))
    }
    sql_by_name["stop_words"] = f"SELECT unnest({list(ENGLISH_STOP_WORDS)}) AS word\n"

    def topological_sort(name: str) -> list[str]:
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[name])
        deps = [
            dep
            for source in sources
            if source in sql_by_name
            for dep in topological_sort(source)
        ]
        return list(dict.fromkeys([*deps, name]))

    def build_statement(name: str) -> str:
        ctes = (
            f"{cte} AS MATERIALIZED (\n{sql_by_name[cte]})"
            for cte in topological_sort(name)
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
