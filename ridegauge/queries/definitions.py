"""Reference SQL definitions of the queries, used to validate their results with DuckDB.

Each ``<name>.sql`` is stored next to its query and is written for clarity, not speed. It reads the input
tables as views, plus any other definitions listed in its ``-- uses:`` directive.
"""

import re
from pathlib import Path

USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> set[str]:
    return {path.stem for path in Path(__file__).parent.glob("*/*.sql")}


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement that includes the definition and all its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        (path,) = Path(__file__).parent.glob(f"*/{cte_name}.sql")
        sql = path.read_text()
        for directive in USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
