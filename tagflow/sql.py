"""Reference SQL (DuckDB dialect) kept beside the jobs it describes.

Each `<job>.sql` file states, over the raw tables registered as views under their own names,
what the job of the same name returns with its default parameters. The tests compare the
Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_FOLDERS = [_HERE / "plans", _HERE / "streaming"]


def reference_sql(name: str) -> str:
    for folder in _FOLDERS:
        p = folder / f"{name}.sql"
        if p.exists():
            return p.read_text(encoding="utf-8")
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
