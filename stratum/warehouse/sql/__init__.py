"""Reference SQL for the warehouse jobs, written independently in DuckDB's
dialect over the raw tables (registered as views named after them).

Each ``<job>.sql`` states what the job returns without sharing any code
with the Spark implementation; the tests run both and compare. A file may
start with ``-- uses: a, b``: the statements of ``a.sql`` and ``b.sql``
are then prepended as common table expressions of those names, so a
report can build on the staging statement it depends on.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "-- uses:"


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(_PREFIX):
        return []
    return [u.strip() for u in first[len(_PREFIX):].split(",") if u.strip()]


def _ordered(name: str, seen: list[str]) -> None:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _ordered(dep, seen)
            seen.append(dep)


def _code(text: str) -> str:
    """The statement without its leading comment lines."""
    lines = text.strip().rstrip(";").splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def statement(name: str) -> str:
    """The full DuckDB statement for job ``name``, with its dependencies inlined."""
    deps: list[str] = []
    _ordered(name, deps)
    body = _code(_text(name))
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_code(_text(d))}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def reference_sql() -> dict[str, str]:
    """Job name to its reference statement, for every job that has one."""
    return {n: statement(n) for n in available()}
