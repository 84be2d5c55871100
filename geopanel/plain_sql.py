"""Reference queries in plain DuckDB SQL, used to verify the Spark plans independently.

Each ``.sql`` file sits next to the code it verifies and reads the raw tables by name. A
``-- uses: a, b`` directive also exposes the results of other files as tables. The queries are
deliberately brute-force and intended for small datasets.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_statement(name: str) -> str:
    """Build a self-contained statement for the query ``name``, with its dependencies as CTEs."""
    steps = TopologicalSorter(_build_dependency_graph(name)).static_order()
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{_load_sql_files()[step]})" for step in steps
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_sql_files())


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    graph = {name: deps}
    for dep in deps:
        graph |= _build_dependency_graph(dep)
    return graph
