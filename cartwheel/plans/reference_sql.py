"""Reference SQL for the batch datasets, in DuckDB's dialect.

Each dataset's statement lives in `sql/<dataset>.sql` next to this module and
builds on the shared definitions in `sql/pipeline_layers.sql`.  The
statements run over the five landed feed tables registered as views under
their table names.  They restate the datasets' definitions plainly (window
functions, a recursive walk for the type 2 history) and serve as an
independent check of the Spark jobs in `jobs`.  Datasets whose exact output
is open (identifier or message spellings, estimates, learned models) have no
statement.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
LAYERS = "pipeline_layers"


@lru_cache(maxsize=None)
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()


def _join(prelude: str, body: str) -> str:
    """The shared WITH list followed by a body, merging a body's own WITH list."""
    if body.upper().startswith("WITH "):
        return prelude + ",\n" + body[len("WITH "):]
    return prelude + "\n" + body


def statement(name: str) -> str:
    """The full DuckDB statement of one dataset."""
    return _join(_text(LAYERS), _text(name))


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != LAYERS)


def all_reference_sql() -> dict[str, str]:
    """Dataset name -> one DuckDB statement over the feed tables."""
    return {name: statement(name) for name in names()}


def prelude_with(extra_ctes: dict[str, str], body: str) -> str:
    """The shared definitions plus `extra_ctes`, then `body`."""
    extra = "".join(f",\n{name} AS ({sql})" for name, sql in extra_ctes.items())
    return _join(_text(LAYERS) + extra, body.strip())
