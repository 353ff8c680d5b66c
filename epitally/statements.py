"""Reference SQL statements that define each job's expected output, in DuckDB's dialect.

Each statement is stored next to its job in a ``.sql`` file. It computes values directly, without
optimizing for scale, so it serves as both a specification and an independent check. A ``-- uses:``
line lists the statements it depends on, each with an optional alias.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its file path."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query over the input tables."""
    return load_statement_file(statement_files()[name])


def load_statement_file(path: Path) -> str:
    """Like :func:`load_statement`, but for any file, which may use this package's statements."""
    ctes = ",\n".join(
        f"{alias} AS (\n{sql})"
        for alias, sql in _resolve_views(path, path.stem).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {path.stem}"


def _resolve_views(path: Path, alias: str) -> dict[str, str]:
    sql = path.read_text(encoding="utf-8")
    views: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            names = dependency.split(" AS ")
            views |= _resolve_views(statement_files()[names[0]], names[-1])
    return views | {alias: sql}
