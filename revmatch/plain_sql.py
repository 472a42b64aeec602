"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each subpackage keeps its statements in a `sql` directory. They define the results independently of
the Spark code, and the tests compare the two. A statement reads the input tables by name, and
declares dependencies on other statements in comment lines such as `-- uses: first, second`.
"""

import re
from functools import cache
from pathlib import Path


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_load_sql_files())


def statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    dependencies = [
        cte
        for line in lines
        for dependency in line.split(", ")
        for cte in _resolve_dependencies(dependency)
    ]
    return list(dict.fromkeys([*dependencies, name]))
