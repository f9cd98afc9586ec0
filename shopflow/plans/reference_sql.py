"""Reference SQL (DuckDB dialect) stating what each job returns.

``sql/shop_models.sql`` states every staging, intermediate, dimension and
fact model once as common table expressions over the raw tables; each job's
``sql/<job>.sql`` selects from them.  The tests run these statements in DuckDB
over the same Parquet files and compare the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """Complete DuckDB statement for job ``name``, or None when none is written."""
    body = _DIR / f"{name}.sql"
    if not body.exists():
        return None
    prelude = (_DIR / "shop_models.sql").read_text()
    return f"{prelude}\nSELECT * FROM (\n{body.read_text()}\n)"
