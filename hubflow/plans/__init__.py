"""Jobs over the hub's tables.

Each job is a function ``job(spark, folder, **parameters) -> DataFrame`` that reads
the tables it needs from ``folder``.  Jobs that change tables write the new state
through :class:`hubflow.operators.store.TableStore` and return what they wrote.
Where a job's result can be stated in SQL, the statement sits beside the module
as ``<job>.sql`` and is used by the tests as an independent check.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
