"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each ``sql/<name>.sql`` file is one query over the source tables by name.  A
first-line comment ``-- uses: a, b`` names the other files it reads as
common table expressions; ``query_sql`` inlines them in dependency order.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@cache
def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    for line in _body(name).splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def _ordered_deps(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        if dep not in seen:
            _ordered_deps(dep, seen)
            if dep not in seen:
                seen.append(dep)


def query_sql(name: str) -> str:
    """The full SQL of ``name`` with its dependencies as CTEs."""
    deps: list[str] = []
    _ordered_deps(name, deps)
    return _with(deps, _statement(name))


def sql_over(uses: list[str], body: str) -> str:
    """``body`` with the named queries (and what they use) as CTEs."""
    deps: list[str] = []
    for name in uses:
        _ordered_deps(name, deps)
        if name not in deps:
            deps.append(name)
    return _with(deps, body.strip())


def _with(deps: list[str], body: str) -> str:
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_statement(d)}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def _statement(name: str) -> str:
    lines = [ln for ln in _body(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
