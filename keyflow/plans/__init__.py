"""The named jobs.

Each job is a function ``(spark, data_dir) -> DataFrame`` over the landed
tables in ``data_dir`` and, where useful, a ``*_from`` function over frames so
that the same logic runs on streams and on other sources.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """DuckDB SQL that states what job ``name`` returns, when one exists.

    The statements read the landed tables as views named after the tables and
    serve as independent checks of the Spark jobs.
    """
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
