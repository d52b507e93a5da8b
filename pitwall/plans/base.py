"""Calling convention of the racing jobs.

Every job takes either ``(spark, data_dir)`` - the folder that holds the nine
racing tables - or an existing ``RacingTables``, plus keyword parameters,
and returns a DataFrame. ``fmt="csv"`` reads a folder of CSV files instead of
Parquet. Jobs call each other through ``RacingTables`` so a
composite job reuses one plan for each shared intermediate table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.tables import RacingTables, as_tables


def racing_job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @functools.wraps(fn)
    def run(spark_or_tables: SparkSession | RacingTables, data_dir: str | None = None, fmt: str = "parquet", **params):
        return fn(as_tables(spark_or_tables, data_dir, fmt), **params)

    return run
