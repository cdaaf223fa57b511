"""Whole jobs over a deployment's stored tables.

Every job is a function ``job(spark, folder, **parameters)`` that reads the
tables it needs from ``folder`` and returns a DataFrame.  Some jobs carry a
DuckDB statement of what they compute, kept as ``<job>.sql`` beside this
module; :func:`reference_sql` returns it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL stating what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
