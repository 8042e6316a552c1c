"""Reference SQL: an independent statement of what each query returns.

Each ``<name>.sql`` file beside the code that computes ``name`` is one DuckDB
statement over the feed tables, registered as views under their own names.
A first line ``-- uses: a, b`` names other statements it reads; they are
added as common table expressions, so every composed statement stands alone.
The test suite runs these statements in DuckDB and compares the results with
the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIRS = (Path(__file__).parent, Path(__file__).parent.parent / "sources",
         Path(__file__).parent.parent / "streaming")


def _path(name: str, extra: tuple[Path, ...] = ()) -> Path:
    for d in (*extra, *_DIRS):
        p = d / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(f"no reference SQL named {name!r}")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def available() -> list[str]:
    """Names of every reference statement."""
    return sorted(p.stem for d in _DIRS for p in d.glob("*.sql"))


def reference_sql(name: str, extra_dirs=()) -> str:
    """The statement ``name`` with the statements it uses inlined as CTEs.

    ``extra_dirs`` are searched first, for statements kept outside the package.
    """
    extra = tuple(Path(d) for d in extra_dirs)
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_path(n, extra).read_text()):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _path(name, extra).read_text().strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_path(d, extra).read_text().strip().rstrip(';')}\n)" for d in order)
    statement = "\n".join(line for line in body.splitlines() if not line.startswith("--")).lstrip()
    if statement[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{statement[5:]}"
    return f"WITH {ctes}\n{statement}"
