"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is one SELECT over the raw tables, registered as
views under their own names. Shared cleaned tables are written once as
fragments (``_<name>.sql``) that a query names on its first line
(``-- needs: a, b``); ``reference_sql`` prepends them as common table
expressions. The SQL is written independently of the Spark code so that
tests can compare the two.
"""

from __future__ import annotations

import re
from importlib import resources

_NEEDS = re.compile(r"^--\s*needs:\s*(.*)$", re.MULTILINE)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def _needs(body: str) -> list[str]:
    m = _NEEDS.search(body)
    return [n.strip() for n in m.group(1).split(",") if n.strip()] if m else []


def _ordered_fragments(roots: list[str]) -> list[str]:
    seen: list[str] = []

    def visit(name: str) -> None:
        if name in seen:
            return
        for dep in _needs(_text(f"_{name}.sql")):
            visit(dep)
        seen.append(name)

    for r in roots:
        visit(r)
    return seen


def _strip_comments(body: str) -> str:
    return "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(body: str) -> str:
    """``body`` with the fragments it needs prepended as common table expressions."""
    frags = _ordered_fragments(_needs(body))
    main = _strip_comments(body).rstrip(";")
    ctes = [f"{f} AS (\n{_strip_comments(_text(f'_{f}.sql')).rstrip(';')}\n)" for f in frags]
    if main[:4].upper() == "WITH":
        own = main[4:].lstrip()
        return "WITH " + ",\n".join(ctes + [own]) if ctes else main
    return ("WITH " + ",\n".join(ctes) + "\n" + main) if ctes else main


def reference_sql() -> dict[str, str]:
    """Query name -> composed reference SQL, for every query that has one."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        name = entry.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = compose(entry.read_text())
    return out
