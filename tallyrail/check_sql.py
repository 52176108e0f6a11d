"""Reference SQL for validating job results with DuckDB on small datasets.

Each statement is stored as ``sql/<name>.sql`` in its job's package. It references input tables by
name, and can reference other statements by name as views.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_check_sql(name: str) -> str:
    """Build a single query with the named statement and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{view} AS (\n{statements()[view]})" for view in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"(?:FROM|JOIN) (\w+)", statements()[name])
    dependencies = [
        view
        for source in sources
        if source in statements()
        for view in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))
