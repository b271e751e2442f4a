"""Runnable jobs: each reads the stored input tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with documented
defaults. Tables are read as ``<tables_dir>/<name>.parquet``. Where a job's result
can also be stated in plain SQL, the statement sits beside the job as
``<job>.sql`` and ``expected_sql`` returns it; the test suite runs it on DuckDB
and compares.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """SQL text stating what job ``name`` returns, over the input tables as views."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
