"""Reference DuckDB SQL that defines each query's expected result over the input tables.

The statements are ``.sql`` files next to the code they describe. They are written for clarity, not
speed, and the tests validate the Spark jobs against them. A ``-- uses: a, b`` line includes
``a.sql`` and ``b.sql`` as CTEs named ``a`` and ``b``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def names() -> set[str]:
    """Return the names of all statements, both queries and their dependencies."""
    return set(_texts())


def _resolve_dependencies(name: str) -> list[str]:
    """Return the direct and transitive dependencies of ``name`` in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_texts()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def load_statement(name: str) -> str:
    """Return the named statement as executable SQL, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_texts()[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_texts()[name]})" if ctes else _texts()[name]
    )
