"""Reference implementations of the jobs, as plain DuckDB SQL over the snapshot tables of a log home.

Each statement is stored next to its job's code and named after the job. The statements favor clarity over scale and
share nothing with the Spark code, so they serve as both documentation and an independent check. Shared CTEs, such
as ``log_files`` or ``distinct_tasks``, are defined once in the ``definitions`` directory.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_DEFINITIONS_DIR = Path(__file__).parent / "definitions"


def load_statements() -> dict[str, str]:
    """Return the complete SQL statement for every job that has one, keyed by job name."""
    files = (
        path
        for path in Path(__file__).parents[1].rglob("*.sql")
        if path.parent != _DEFINITIONS_DIR
    )
    return {
        path.stem: prepend_definitions(path.read_text(encoding="utf-8"))
        for path in sorted(files)
    }


def prepend_definitions(sql: str) -> str:
    """Prepend the shared CTEs that the statement depends on, directly or transitively."""
    definitions = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _DEFINITIONS_DIR.glob("*.sql")
    }

    def find_dependencies(query: str) -> list[str]:
        return sorted(
            definitions.keys() & set(re.findall(r"(?:FROM|JOIN) (\w+)", query))
        )

    deps, pending = {}, find_dependencies(sql)
    while pending:
        name = pending.pop()
        deps[name] = find_dependencies(definitions[name])
        pending += [dep for dep in deps[name] if dep not in deps]
    ctes = ",\n".join(
        f"{name} AS (\n{definitions[name]})"
        for name in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql
