"""An exactly-once changelog sink for streaming aggregates.

A streaming aggregation in update mode emits, per micro-batch, the groups
whose value changed. ``write_changes`` stores each micro-batch in a new
folder ``batch_id=<n>/v=<attempt>``; a batch replayed after a failure writes
another attempt with the same rows, and readers take one committed attempt
per batch, so a restart neither loses nor repeats changes and nothing
written earlier is deleted. ``current_state`` reads the latest value of
every key, which equals the aggregate over everything the stream has seen.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.store import committed_versions, list_children, new_run_id


def write_changes(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # A fresh attempt folder: only this call writes it.
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}/v={new_run_id()}")

    return write


def current_state(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Latest stored value of every key across all committed batches."""
    attempts = []
    for name in sorted(list_children(spark, path)):
        if name.startswith("batch_id="):
            versions = committed_versions(spark, f"{path}/{name}")
            if versions:
                attempts.append(versions[-1])
    if not attempts:
        raise FileNotFoundError(f"no committed changes below {path}")
    changes = spark.read.option("basePath", path).parquet(*attempts).drop("v")
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
