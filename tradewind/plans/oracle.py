"""DuckDB reference SQL for the queries whose result SQL can state.

Each ``sql/<query>.sql`` file computes one query over the raw tables registered as
views under their names. Files that start with ``-- uses: warehouse`` are prefixed
with ``sql/warehouse.sql``, which states the load rules (first row per key, parent
checks, parsing) as common table expressions named ``w_<table>``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDES = {"warehouse": "warehouse.sql"}


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL text."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name in PRELUDES.values():
            continue
        text = path.read_text()
        first = text.splitlines()[0] if text else ""
        if first.startswith("-- uses:"):
            prelude = (SQL_DIR / PRELUDES[first.split(":", 1)[1].strip()]).read_text().rstrip()
            body = "\n".join(text.splitlines()[1:]).strip()
            text = f"{prelude},\n{body}" if body.lower().startswith("q_") else f"{prelude}\n{body}"
        out[path.stem] = text
    return out
