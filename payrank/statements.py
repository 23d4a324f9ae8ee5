"""Reference implementations of the jobs in plain DuckDB SQL, used by tests to verify job output.

The statements live in the `sql` folders next to the jobs and favour clarity over performance.
A statement can reference another's result by name.
"""

import re
from importlib.resources import files

STATEMENTS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for package in ("payrank.plans", "payrank.streaming")
    for file in files(package).joinpath("sql").iterdir()
    if file.name.endswith(".sql")
}


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the named statement and its transitive dependencies in topological order."""
    dependencies = {}
    for table_name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", STATEMENTS[name]):
        if table_name in STATEMENTS:
            dependencies |= _resolve_dependencies(table_name)
    return dependencies | {name: STATEMENTS[name]}
