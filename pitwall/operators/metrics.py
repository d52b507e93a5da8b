"""Classifier quality as DataFrame aggregates.

Every metric is a small aggregate over the scored rows, so it runs where the
rows are. The exact ROC area never sorts all scores in one task: scores are
first counted per distinct value, the distinct values are cut into at most
``blocks`` ordered ranges by approximate quantiles, negatives below each
score are accumulated inside its range, and range offsets come from a window
over at most ``blocks`` rows.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROBABILITY_FLOOR = 1e-7


def _ratio(a: Column, b: Column) -> Column:
    """a / b as a double, 0 on a zero denominator."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """One row: tp, fp, fn, tn of a 0/1 prediction against a 0/1 label."""
    p = F.col(prediction).cast("double")
    y = F.col(label).cast("double")
    return df.agg(
        F.count_if((p == 1.0) & (y == 1.0)).alias("tp"),
        F.count_if((p == 1.0) & (y == 0.0)).alias("fp"),
        F.count_if((p == 0.0) & (y == 1.0)).alias("fn"),
        F.count_if((p == 0.0) & (y == 0.0)).alias("tn"),
    )


def hard_roc_auc(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """ROC area of a 0/1 prediction, (TPR + TNR) / 2, with its counts."""
    c = confusion_counts(df, prediction, label)
    tpr = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    tnr = _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    return c.select(((tpr + tnr) / 2.0).alias("hard_roc_auc"), "tp", "fp", "fn", "tn")


def hard_pr_auc(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """Precision-recall area of a 0/1 prediction: the curve through
    (0, P), (R, P) and (1, b), with b the positive rate."""
    c = confusion_counts(df, prediction, label)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    base = _ratio(tp + fn, tp + fp + fn + tn)
    area = recall * precision + (F.lit(1.0) - recall) * (precision + base) / 2.0
    return c.select(area.alias("pr_auc"), precision.alias("precision"), recall.alias("recall"))


def accuracy(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """One row: share of rows where prediction equals label (NULL on no rows)."""
    hit = F.col(prediction).cast("double") == F.col(label).cast("double")
    return df.agg(
        F.try_divide(F.count_if(hit).cast("double"), F.count(F.lit(1)).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    )


def class_report(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """Precision, recall, F1 and support per label class present."""
    pairs = df.groupBy(
        F.col(label).cast("double").alias("_y"), F.col(prediction).cast("double").alias("_p")
    ).agg(F.count(F.lit(1)).alias("_n"))
    truth = pairs.groupBy(F.col("_y").alias("class")).agg(
        F.sum("_n").alias("support"),
        F.sum(F.when(F.col("_y") == F.col("_p"), F.col("_n")).otherwise(0)).alias("_tp"),
    )
    predicted = pairs.groupBy(F.col("_p").alias("class")).agg(F.sum("_n").alias("_predicted"))
    joined = truth.join(predicted, "class", "left")
    precision = _ratio(F.col("_tp"), F.coalesce(F.col("_predicted"), F.lit(0)))
    recall = _ratio(F.col("_tp"), F.col("support"))
    f1 = _ratio(2.0 * precision * recall, precision + recall)
    return joined.select(
        "class",
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
        F.col("support").cast("bigint").alias("support"),
    )


def _score_blocks(counts: DataFrame, score: str, blocks: int) -> DataFrame:
    """Add ``_block``: ordered ranges of ``score`` from approximate quantiles.

    Only the at most ``blocks - 1`` cut points travel to the driver.
    """
    probs = [i / blocks for i in range(1, blocks)]
    cuts = counts.approxQuantile(score, probs, 1.0 / (4 * blocks)) if probs else []
    splits = [float("-inf")] + sorted(set(c for c in cuts if c is not None)) + [float("inf")]
    if len(splits) < 3:
        return counts.withColumn("_block", F.lit(0))
    bucketizer = Bucketizer(splits=splits, inputCol="_score_d", outputCol="_block_d")
    staged = counts.withColumn("_score_d", F.col(score).cast("double"))
    return bucketizer.transform(staged).withColumn("_block", F.col("_block_d").cast("int")).drop(
        "_score_d", "_block_d"
    )


def roc_auc(df: DataFrame, score: str, label: str, blocks: int = 1000) -> DataFrame:
    """Exact ROC area: the chance that a random positive scores above a
    random negative, ties counting half. One row: roc_auc, positives,
    negatives; roc_auc is NULL when a class is empty. The rows are read once;
    the cut points and the area both come from the counts per score."""
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    counts = rows.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label).cast("double") == 1.0).alias("_pos"),
        F.count_if(F.col(label).cast("double") == 0.0).alias("_neg"),
    ).persist()
    try:
        area = _area_of_counts(counts, blocks)
        return df.sparkSession.createDataFrame(area.collect(), area.schema)
    finally:
        counts.unpersist()


def roc_auc_by(df: DataFrame, group: str, score: str, label: str, out: str = "roc_auc", ranges: int = 1000) -> DataFrame:
    """Exact ROC area of each ``group``: ``group`` and ``out``, NULL where a group has one class only.
    Scores are cut into ranges of 1 / ``ranges``, so a large group spreads over many tasks."""
    counts = df.groupBy(group, F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    ).withColumn("_range", F.floor(F.col("_s") * ranges))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy(group, "_range").agg(F.sum("_neg").alias("_n")).select(
        group, "_range", F.coalesce(F.sum("_n").over(before(group).orderBy("_range")), F.lit(0)).alias("_offset"))
    below = F.coalesce(F.sum("_neg").over(before(group, "_range").orderBy("_s")), F.lit(0))
    placed = counts.withColumn("_below", below).join(offsets, [group, "_range"])
    wins = F.sum(F.col("_pos") * (F.col("_offset") + F.col("_below") + F.col("_neg") / 2))
    return placed.groupBy(group).agg(F.try_divide(wins, F.sum("_pos").cast("double") * F.sum("_neg")).alias(out))


def _area_of_counts(counts: DataFrame, blocks: int) -> DataFrame:
    """ROC area from positives and negatives (``_pos``, ``_neg``) per score ``_s``."""
    staged = _score_blocks(counts, "_s", blocks)
    within = Window.partitionBy("_block").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(within), F.lit(0)))
    totals = staged.groupBy("_block").agg(F.sum("_neg").alias("_block_neg"))
    offsets = totals.select(
        "_block",
        F.coalesce(
            F.sum("_block_neg").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # At most ``blocks`` offset rows: a bounded broadcast.
    scored = staged.join(F.broadcast(offsets), "_block", "left")
    wins = F.col("_pos").cast("double") * (
        (F.col("_offset") + F.col("_neg_before")).cast("double") + 0.5 * F.col("_neg").cast("double")
    )
    agg = scored.agg(
        F.sum(wins).alias("_wins"),
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
    )
    return agg.select(
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("roc_auc"),
        F.coalesce("positives", F.lit(0).cast("bigint")).alias("positives"),
        F.coalesce("negatives", F.lit(0).cast("bigint")).alias("negatives"),
    )


def binned_roc_auc(df: DataFrame, score: str, label: str, bins: int = 1000) -> DataFrame:
    """Approximate ROC area with scores grouped into at most ``bins`` ranges
    of consecutive values; pairs inside one range count half."""
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    staged = _score_blocks(rows.withColumn("_s", F.col(score).cast("double")), "_s", bins)
    per_bin = staged.groupBy("_block").agg(
        F.count_if(F.col(label).cast("double") == 1.0).alias("_pos"),
        F.count_if(F.col(label).cast("double") == 0.0).alias("_neg"),
    )
    # At most ``bins`` rows, so one ordered window is cheap.
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    wins = F.col("_pos").cast("double") * (
        F.col("_neg_before").cast("double") + 0.5 * F.col("_neg").cast("double")
    )
    agg = per_bin.agg(
        F.sum(wins).alias("_wins"),
        F.sum("_pos").cast("bigint").alias("positives"),
        F.sum("_neg").cast("bigint").alias("negatives"),
    )
    return agg.select(
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("roc_auc"),
        F.coalesce("positives", F.lit(0).cast("bigint")).alias("positives"),
        F.coalesce("negatives", F.lit(0).cast("bigint")).alias("negatives"),
    )


def clipped_log_loss(true_class_probability: Column) -> Column:
    """Per-row cross-entropy; missing or tiny probabilities are floored."""
    p = F.greatest(F.coalesce(true_class_probability, F.lit(0.0)), F.lit(PROBABILITY_FLOOR))
    return -F.log(p)
