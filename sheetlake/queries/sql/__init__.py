"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements favour clarity over performance and share no code with the Spark jobs, so the
tests use them as an independent check. Each file is one SELECT. A first line `-- uses: a, b` declares
dependencies on other files, whose results can then be referenced as tables.
"""

from graphlib import TopologicalSorter
from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build the named statement as self-contained SQL, with its dependencies prepended as CTEs."""
    graph: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        first_line = _read_sql_file(cte_name).partition("\n")[0]
        graph[cte_name] = (
            first_line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
            if _DEPENDENCY_PREFIX in first_line
            else []
        )
        pending.extend(graph[cte_name])
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_file(cte_name)})"
        for cte_name in TopologicalSorter(graph).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
