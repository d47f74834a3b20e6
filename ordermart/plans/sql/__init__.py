"""Plain SQL statements of what the queries return, for DuckDB over the raw tables
registered as views under their own names. They state each result the direct way
(windows over all rows, range joins, NTILE), so they check the scalable Spark forms
independently.

A statement may begin with `-- with: a, b` to use the results of other statements
as named inputs; `statement(name)` returns the SQL with those inputs attached."""

from __future__ import annotations

from importlib.resources import files


def _text(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text()


def _inputs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- with:"):
        return [n.strip() for n in first[len("-- with:"):].split(",") if n.strip()]
    return []


def _closure(name: str, seen: list[str]) -> None:
    for dep in _inputs(_text(name)):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    text = _text(name)
    deps: list[str] = []
    _closure(name, deps)
    if not deps:
        return text
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n)"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in files(__package__).iterdir() if p.name.endswith(".sql"))
