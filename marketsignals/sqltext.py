"""SQL statements, one ``.sql`` file per query beside the query's code, stating what the query returns.

They are written for DuckDB over the tables registered as views under their
names, and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_statements() -> dict[str, str]:
    """Every ``<query>.sql`` in the package, keyed by query name."""
    out = {}
    for path in sorted(_ROOT.rglob("*.sql")):
        out[path.stem] = path.read_text(encoding="utf-8")
    return out
