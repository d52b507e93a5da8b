"""Category encoders fitted on training rows.

Vocabularies are computed by Spark aggregates. Only values that name the slots
of a model reach the driver, where the model keeps a weight for each of them.
All other vocabularies stay tables, or are refused above a size that the caller sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_VOCABULARY = 1000


class VocabularyTooLarge(ValueError):
    """A column has more distinct values than its cap allows."""


def ordered_index(df: DataFrame, group: str, order: Sequence[Column], out: str = "index") -> DataFrame:
    """Add ``out``: the 0-based position of each row inside its ``group`` in
    ``order`` (which, with ``group``, must identify rows uniquely).

    No group is gathered into one task: rows are range-partitioned on
    ``(group, *order)`` and numbered inside each partition; each partition's
    start comes from the row counts of the partitions before it (a table
    with one row per partition), and each group's start from its smallest
    position.
    """
    keys = [F.col(group), *order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # monotonically_increasing_id is (partition id << 33) + row position.
    numbered = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    placed = numbered.join(F.broadcast(starts), "_pid").withColumn("_global", F.col("_start") + F.col("_pos"))
    firsts = placed.groupBy(group).agg(F.min("_global").alias("_first"))
    return placed.join(firsts, group).withColumn(out, (F.col("_global") - F.col("_first")).cast("int")).drop(
        "_pid", "_pos", "_start", "_global", "_first"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows ``(column, value, frequency)``: every value of each column as text, from one pass."""
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        )
    )
    return pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("frequency"))


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows ``(column, value, frequency, index)``: every value of each column
    as text, indexed from 0 by falling frequency, ties by value (binary order)."""
    ranked = ordered_index(value_counts(df, columns), "column", [F.desc("frequency"), F.asc("value")])
    return ranked.select("column", "value", "frequency", "index")


def vocabulary(df: DataFrame, column: str, max_size: int = DEFAULT_MAX_VOCABULARY) -> DataFrame:
    """Rows ``(position, value)``: distinct values of ``column`` in ascending
    binary order. Raises ``VocabularyTooLarge`` above ``max_size`` values."""
    values = df.select(F.col(column).cast("string").alias("value")).where(F.col("value").isNotNull()).distinct()
    if values.limit(max_size + 1).count() > max_size:
        raise VocabularyTooLarge(f"{column} has more than {max_size} distinct values")
    # At most max_size rows: one ordered window is cheap.
    return values.select(
        (F.row_number().over(Window.orderBy("value")) - 1).cast("int").alias("position"), "value"
    )


def collect_vocabulary(vocab: DataFrame, max_size: int = DEFAULT_MAX_VOCABULARY) -> list[str]:
    """Values of a ``(position|index, value)`` table in order, capped."""
    order_col = "position" if "position" in vocab.columns else "index"
    rows = vocab.orderBy(order_col).limit(max_size + 1).collect()
    if len(rows) > max_size:
        raise VocabularyTooLarge(f"vocabulary exceeds {max_size} values")
    return [r["value"] for r in rows]


def lookup(values: list[str], column: str) -> Column:
    """Position of ``column``'s text in ``values``; NULL when absent."""
    if not values:
        return F.lit(None).cast("int")
    mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))])
    return mapping[F.col(column).cast("string")]


def one_hot_array(position: Column, width: int) -> Column:
    """Array of ``width`` doubles with 1.0 at ``position``; all zeros when
    ``position`` is NULL or out of range."""
    if width == 0:
        return F.array().cast("array<double>")
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda j: F.when(j == position, F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def indicator_vectors(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Add ``<column>_indicators``, a sparse 0/1 vector with one slot per distinct
    value, for each column; and the table that names the slots
    (``column``, ``value``, ``frequency``, ``index``).

    No number of values is too large: values are indexed and joined as tables.
    A NULL has a slot of its own.
    """
    slots = category_index(df, columns)
    staged = df
    for c in columns:
        own = slots.where(F.col("column") == F.lit(c)).select(
            F.col("value").alias(f"_{c}_value"), F.col("index").cast("double").alias(f"_{c}_slot"))
        staged = staged.join(own, F.col(c).cast("string").eqNullSafe(F.col(f"_{c}_value"))).drop(f"_{c}_value")
    names = [f"_{c}_slot" for c in columns]
    if df.isEmpty():
        return staged.withColumnsRenamed(dict(zip(names, [f"{c}_indicators" for c in columns]))), slots
    encoder = OneHotEncoder(inputCols=names, outputCols=[f"{c}_indicators" for c in columns], dropLast=False)
    return encoder.fit(staged).transform(staged).drop(*names), slots


@dataclass
class OneHotFeatures:
    """Numeric columns followed by one-hot blocks of categorical columns.

    Fitted on training rows: each block has one slot per training value of
    its column in ``category_index`` order; unseen values give all zeros.
    """

    numeric: list[str]
    categorical: dict[str, str]  # column -> slot name prefix
    vocabularies: dict[str, list[str]] = field(default_factory=dict)
    encoder: OneHotEncoderModel | None = None

    @property
    def names(self) -> list[str]:
        out = list(self.numeric)
        for c, prefix in self.categorical.items():
            out += [f"{prefix}_{v}" for v in self.vocabularies[c]]
        return out

    @property
    def width(self) -> int:
        return len(self.names)

    def fit(self, train: DataFrame) -> "OneHotFeatures":
        """Learn the values from one pass over ``train``. A model has one slot, with
        a name and a weight, for each value, so no more values than slots reach the driver."""
        counts = value_counts(train, list(self.categorical)).where(F.col("value").isNotNull()).collect()
        for c in self.categorical:
            own = sorted((-r["frequency"], r["value"]) for r in counts if r["column"] == c)
            self.vocabularies[c] = [value for _, value in own]
        # The encoder only needs each column's largest index.
        largest = train.sparkSession.range(1).select(
            *[F.lit(float(max(len(known) - 1, 0))).alias(f"_{c}_idx") for c, known in self.vocabularies.items()])
        self.encoder = OneHotEncoder(
            inputCols=[f"_{c}_idx" for c in self.categorical],
            outputCols=[f"_{c}_vec" for c in self.categorical],
            dropLast=True,
            handleInvalid="keep",
        ).fit(largest)
        return self

    def _indexed(self, df: DataFrame) -> DataFrame:
        for c, known in self.vocabularies.items():
            slots = df.sparkSession.createDataFrame(
                [(v, float(i)) for i, v in enumerate(known)], f"_{c}_value string, _{c}_slot double")
            df = df.join(F.broadcast(slots), F.col(c).cast("string") == F.col(f"_{c}_value"), "left").withColumn(
                f"_{c}_idx", F.coalesce(f"_{c}_slot", F.lit(float(len(known))))).drop(f"_{c}_value", f"_{c}_slot")
        return df

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Add vector column ``out``."""
        staged = self.encoder.transform(self._indexed(df))
        assembler = VectorAssembler(
            inputCols=self.numeric + [f"_{c}_vec" for c in self.categorical], outputCol=out
        )
        drop = [f"_{c}_idx" for c in self.categorical] + [f"_{c}_vec" for c in self.categorical]
        return assembler.transform(staged).drop(*drop)

    def transform_array(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Add ``out`` as an array of doubles."""
        return self.transform(df, out).withColumn(out, vector_to_array(F.col(out)))
