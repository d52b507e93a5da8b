"""Running totals per entity that survive a hot entity.

A plain ``sum(...) over (partition by driver order by ...)`` sends every row
of one driver to one task. In a racing archive one veteran can own a tenth
or more of all results, so that task would hold a tenth of the table.

``blocked_running_sum`` splits each entity's history into ordered blocks
(race dates, say). Rows are partitioned by ``(entity, block)``, so one
entity's rows spread over as many tasks as it has blocks. Per-block totals
are pre-aggregated map-side, turned into block offsets by a window over the
much smaller ``(entity, block)`` table, and added back with one equi-join
whose large side is already partitioned on the join keys. The rows are read
twice, so a table that takes work to build is best stored by these keys first
(``pitwall.sources.store.store_bucketed``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def blocked_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order: str,
    value: str,
    out: str,
    inclusive: bool,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``keys`` that
    come before this row in ``(block, order)`` order.

    ``order`` must be an integral column. With ``inclusive=False`` only
    strictly earlier positions count; rows tied with this one on
    ``(block, order)`` are left out, this row included. With
    ``inclusive=True`` every row up to and including this position counts,
    ties included (a RANGE frame). NULL values count as 0. Rows with a NULL
    key or block keep their own values and get NULL.
    """
    keys = list(keys)
    part = keys + [block]
    # Both branches need rows by (entity, block). Where ``df`` is stored that way,
    # neither moves them; else whole rows move once, and block totals once more.
    upper = Window.currentRow if inclusive else -1
    within = (
        Window.partitionBy(*part)
        .orderBy(F.col(order))
        .rangeBetween(Window.unboundedPreceding, upper)
    )
    with_within = df.withColumn(
        "_within_block", F.coalesce(F.sum(F.col(value)).over(within), F.lit(0))
    )

    totals = df.groupBy(*part).agg(F.coalesce(F.sum(F.col(value)), F.lit(0)).alias("_block_total"))
    earlier_blocks = Window.partitionBy(*keys).orderBy(F.col(block)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *part, F.coalesce(F.sum("_block_total").over(earlier_blocks), F.lit(0)).alias("_block_offset")
    )
    joined = with_within.join(offsets, on=part, how="left")
    result = joined.withColumn(out, (F.col("_block_offset") + F.col("_within_block")).cast("bigint"))
    null_key = None
    for c in part:
        cond = F.col(c).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    result = result.withColumn(out, F.when(null_key, F.lit(None).cast("bigint")).otherwise(F.col(out)))
    return result.drop("_within_block", "_block_offset").select(*df.columns, out)


def block_of_integer(c: str, width: int) -> Column:
    """Ordered block of an integral column: consecutive ranges of ``width``."""
    return F.floor(F.col(c) / F.lit(width)).cast("bigint")
