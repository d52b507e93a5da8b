"""Import of archives that arrive as CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.encoding import value_counts
from pitwall.sources.schemas import RACING_SCHEMAS
from pitwall.sources.tables import RacingTables


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, values that are not NULL and different values of every column, from one pass over ``df``."""
    columns = df.sparkSession.createDataFrame([(table, c) for c in df.columns], "table string, column string")
    counts = value_counts(df, df.columns).groupBy("column").agg(
        F.sum("frequency").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("frequency"))).alias("filled"),
        F.count("value").alias("distinct_values"))
    zero = {"rows": 0, "filled": 0, "distinct_values": 0}
    return columns.join(F.broadcast(counts), "column", "left").select("table", "column", *zero).fillna(zero)


def import_csv_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Import the nine racing tables from CSV files and profile each column.

    Each table is written with its declared types as a new version of the imported
    table, which replaces the one before. A missing column, or a value that does not
    read as its type, fails the import. The profile describes the tables as written.
    """
    tables = RacingTables(spark, folder, "csv")
    profiles = [column_profile(tables.store.write(tables.table(name), f"imported_{name}", final=True), name) for name in RACING_SCHEMAS]
    return reduce(DataFrame.unionByName, profiles)
