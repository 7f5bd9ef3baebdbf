"""DuckDB SQL stating what some jobs return, used to test them.

Each ``<name>.sql`` file computes the same rows as the job of that name over the
raw tables registered as views under their own names.

A statement may build on others: a header line ``-- uses: a, b`` makes the
results of ``a.sql`` and ``b.sql`` available to it under the names ``a`` and
``b`` (as common table expressions placed before the statement's own).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_USES = "-- uses:"


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith(_USES):
            return [name.strip() for name in line[len(_USES):].split(",") if name.strip()]
    return []


def _body(text: str) -> str:
    """The statement without its leading comment lines."""
    lines = text.splitlines()
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines)


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``, with the statements it uses inlined."""
    text = (_HERE / f"{name}.sql").read_text()
    used = _uses(text)
    if not used:
        return text
    ctes = ",\n".join(f"{u} AS (\n{statement(u)}\n)" for u in used)
    body = _body(text)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all statements, sorted."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
