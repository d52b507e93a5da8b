"""Effects of two partners on shared results, by penalised least squares.

Every result is explained by an effect of each of its two partners. All that the
solution needs is one row per pair of partners that met. The effects of the first
side follow directly from those of the second, which are found by conjugate
gradients. Vectors and pairs are tables all along, so neither side has to fit into
one machine, and each step is stored, so a lost executor costs one step at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MOST_STEPS = 500


def two_way_effects(
    pairs: DataFrame, penalty: float, store: Callable[[DataFrame, int], DataFrame], tolerance: float = 1e-5,
) -> tuple[DataFrame, DataFrame]:
    """Effects of both sides: ``first``, ``effect`` and ``second``, ``effect``.

    ``pairs`` has ``first``, ``second``, ``n`` (their common results) and ``total`` (the
    sum of those results). The effects minimise the sum over results of (result -
    effects of both) squared plus ``penalty`` times all squared effects. They lie within
    ``tolerance`` of the solution: no effect is further off than the length of the
    remaining gradient divided by the penalty, and the steps end when that is reached.
    ``store`` writes a table of a given step to shared storage and returns it.
    """
    # A first partner meets each second partner in one row, so even a busy one has few rows.
    own = Window.partitionBy("first")
    cells = pairs.repartition("first").select(
        "*", (F.sum("n").over(own) + penalty).alias("_weight"), F.sum("total").over(own).alias("_sum")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # What is left for the second side once the first has taken its share.
        left = cells.groupBy("second").agg(
            (F.sum("n") + penalty).alias("diagonal"), F.sum(F.col("total") - F.col("n") * F.col("_sum") / F.col("_weight")).alias("r"))
        state = left.select("second", "diagonal", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("diagonal")).alias("p"))
        for step in range(MOST_STEPS):
            shared = cells.join(state.select("second", "p"), "second").withColumn("_u", F.sum(F.col("n") * F.col("p")).over(own))
            pull = shared.groupBy("second").agg(F.sum(F.col("n") * F.col("_u") / F.col("_weight")).alias("_pull"))
            state = store(state.join(pull, "second").withColumn("q", F.col("diagonal") * F.col("p") - F.col("_pull")).drop("_pull"), step)
            by = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("diagonal"))
            sums = state.agg(by("r", "r").alias("rr"), by("r", "q").alias("rq"), by("q", "q").alias("qq"),
                             F.sum(F.col("p") * F.col("q")).alias("pq"), F.sqrt(F.sum(F.col("r") ** 2)).alias("rest")).first()
            if not sums["rest"] or sums["rest"] <= tolerance * penalty:
                break
            length = sums["rr"] / sums["pq"]
            turn = (sums["rr"] - 2 * length * sums["rq"] + length ** 2 * sums["qq"]) / sums["rr"]
            rest = F.col("r") - length * F.col("q")
            state = state.select("second", "diagonal", (F.col("x") + length * F.col("p")).alias("x"), rest.alias("r"),
                                 (rest / F.col("diagonal") + turn * F.col("p")).alias("p"))
        else:
            raise ArithmeticError(f"no solution within {tolerance} after {MOST_STEPS} steps")
        second = state.select("second", F.col("x").alias("effect"))
        first = cells.join(second, "second").groupBy("first", "_weight", "_sum").agg(F.sum(F.col("n") * F.col("effect")).alias("_taken"))
        return store(first.select("first", ((F.col("_sum") - F.col("_taken")) / F.col("_weight")).alias("effect")), -1), second
    finally:
        cells.unpersist()
