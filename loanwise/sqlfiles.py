"""Reference SQL kept beside the code it checks.

Each ``<name>.sql`` file next to a module states in DuckDB SQL what the job
``name`` returns, over views named like the source tables.  A file may read
the result of another job as a relation of that job's name; ``reference_sql``
prepends those as common table expressions, so every returned text is one
self-contained query.
"""

from __future__ import annotations

import functools
import pathlib
import re

_ROOT = pathlib.Path(__file__).parent
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


@functools.cache
def _files() -> dict[str, pathlib.Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(_files())


def _body(name: str) -> str:
    return _files()[name].read_text()


def _dependencies(name: str, seen: list[str]) -> list[str]:
    for match in _USES.finditer(_body(name)):
        for dep in (d.strip() for d in match.group(1).split(",")):
            if dep and dep not in seen:
                _dependencies(dep, seen)
                if dep not in seen:
                    seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """The self-contained DuckDB query for job ``name``."""
    deps = _dependencies(name, [])
    body = _body(name).strip().rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep).strip().rstrip(';')}\n)" for dep in deps)
    lines = [line for line in body.splitlines() if not line.lstrip().startswith("--")]
    query = "\n".join(lines).strip()
    if query[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{query[5:]}"
    return f"WITH {ctes}\n{query}"
