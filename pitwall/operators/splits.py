"""Train, validation and test splits.

Keyed splits hash an integer key into 1000 buckets with
``functions.columns.split_bucket``, so a row's part never depends on
partitioning, row order or cluster size, and a rerun reproduces the split
exactly. ``random_split`` is Spark's seeded per-row draw, which is only
repeatable for a fixed partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import split_bucket


def train_test_split(
    df: DataFrame, key: str, train_buckets: int = 700, folds: int = 5
) -> DataFrame:
    """Add ``bucket``, ``split`` ('train' below ``train_buckets``, else 'test')
    and ``fold`` (bucket mod ``folds`` on training rows, NULL on test rows)."""
    bucket = split_bucket(key)
    out = df.withColumn("bucket", bucket)
    train = F.col("bucket") < F.lit(train_buckets)
    return out.withColumns(
        {
            "split": F.when(train, F.lit("train")).otherwise(F.lit("test")),
            "fold": F.when(train, (F.col("bucket") % F.lit(folds)).cast("int")),
        }
    )


def three_way_split(
    df: DataFrame, key: str, test_buckets: int = 250, train_buckets: int = 625
) -> DataFrame:
    """Add ``bucket`` and ``split``: 'test' below ``test_buckets``, 'train'
    below ``train_buckets``, else 'validation'."""
    out = df.withColumn("bucket", split_bucket(key))
    b = F.col("bucket")
    return out.withColumn(
        "split",
        F.when(b < test_buckets, F.lit("test"))
        .when(b < train_buckets, F.lit("train"))
        .otherwise(F.lit("validation")),
    )


def random_split(df: DataFrame, train_share: float = 0.7, seed: int = 123) -> DataFrame:
    """Add ``split`` from an independent seeded draw per row."""
    return df.withColumn(
        "split", F.when(F.rand(seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    )


def holdout_split(df: DataFrame, held_out: Column) -> DataFrame:
    """Add ``split``: 'test' where ``held_out`` is true, else 'train'."""
    return df.withColumn(
        "split", F.when(F.coalesce(held_out, F.lit(False)), F.lit("test")).otherwise(F.lit("train"))
    )


def part_sizes(df: DataFrame, by: str = "split") -> DataFrame:
    """Rows and share of all rows per value of ``by``."""
    total = df.agg(F.count(F.lit(1))).scalar()
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows")).select(
        by,
        F.col("rows").alias("row_count"),
        F.try_divide(F.col("rows").cast("double"), total.cast("double")).alias("share"),
    )
