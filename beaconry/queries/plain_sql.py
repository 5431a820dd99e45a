"""Load the reference DuckDB SQL that defines each query's expected result.

``<name>.sql`` contains one ``SELECT`` over the raw inputs. A ``-- uses: a, b`` directive makes
the results of ``a.sql`` and ``b.sql`` available to it under those names.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.*)", re.MULTILINE)


def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def plain_sql(name: str) -> str:
    """Build a self-contained SQL statement with the query's dependencies as common table expressions."""
    files = sql_files()
    sql, deps, pending = {}, {}, [name]
    while pending:
        query = pending.pop()
        sql[query] = files[query].read_text(encoding="utf-8")
        deps[query] = [
            dep
            for line in _USES_DIRECTIVE.findall(sql[query])
            for dep in line.split(", ")
        ]
        pending += [dep for dep in deps[query] if dep not in sql]
    ctes = ",\n".join(
        f"{query} AS MATERIALIZED (\n{sql[query]})"
        for query in TopologicalSorter(deps).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
