"""Positions of rows in a sorted order, without sorting in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import stored, stored_side


def numbered(rows: DataFrame, order: Sequence[Column], label: str, group: str | None = None, out: str = "place") -> DataFrame:
    """Add ``out``, the position of each row in ``order`` from 0 on, to stored ``rows``.

    With ``group``, a column without nulls, positions count within each group;
    a group of any size spreads over as many tasks as it needs. Rows are dealt by
    ranges, numbered in each part, and moved on by the rows in the parts before.
    """
    group_key = F.col(group) if group else F.lit(0)
    keys = [F.col(group), *order] if group else list(order)
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The number of the part is in the upper bits.
    placed = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), label).withColumns(
        {"_part": F.shiftright("_row", 33), "_group": group_key})
    parts = placed.groupBy("_group", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_group", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(stored_side(starts, f"{label}-parts"), ["_group", "_part"]).withColumn(
        out, F.col("_row") + F.col("_shift")).select(*rows.columns, out)
