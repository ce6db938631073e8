"""SQL statements of the named queries, for testing them against another engine.

Each ``sql/<query>.sql`` file is the final SELECT of one query in DuckDB's
dialect; ``sql/_base.sql`` holds the shared common table expressions
(deduplicated rows, cleaned listings, localities, features, ...).  The SQL
states the result directly from the input tables, registered as views under
their table names, so it checks the Spark plans independently.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str | None:
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def query_sql(name: str) -> str | None:
    """The complete SQL statement of query ``name``, or None if it has none."""
    final = _read(name)
    if final is None:
        return None
    base = _strip_comments(_read("_base") or "").strip()
    final = _strip_comments(final).strip()
    if final[:4].upper() == "WITH":
        return f"WITH {base},\n{final[4:].lstrip()}"
    return f"WITH {base}\n{final}"
