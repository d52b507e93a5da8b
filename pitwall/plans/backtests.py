"""The finish model as it would be used: on seasons that lie ahead and circuits it has never seen.

All models of a test are trained together. Each learns from its own parts of the
rows alone, with inputs standardised by them, and values that they lack have no
weight, so every model equals one that was trained on a table of these parts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.encoding import OneHotFeatures
from pitwall.operators.metrics import clipped_log_loss, roc_auc_by
from pitwall.operators.networks import class_chances, part_moments, regression_on, train_networks
from pitwall.plans.base import racing_job
from pitwall.plans.datasets import FINISH_BLOCKS, FINISH_NUMERIC, stored_finish_tables
from pitwall.plans.features import entry_form_features
from pitwall.sources.tables import RacingTables

WEIGHT_PENALTY = 0.01
FORM_COLUMNS = ["driver_results", "driver_finish_share", "team_finish_share", "circuit_finish_share", "days_since_race"]


def mean_log_loss():
    """Mean of minus the logarithm of the chance that was given to the true label."""
    return F.avg(clipped_log_loss(F.when(F.col("label") == 1, F.col("chance")).otherwise(1 - F.col("chance")))).alias("log_loss")


def part_quality(tables: RacingTables, part_col: str, learns: Callable[[int, int], bool], penalty: float) -> DataFrame:
    """Hold out each value of ``part_col`` in turn and train on the values for which
    ``learns(held out, other)`` is true; values that leave nothing to train on are skipped.

    One row per held-out ``part``: rows on both sides, share of finishes, ROC areas of the
    model and of the number of earlier finishes, and log loss."""
    rows = stored_finish_tables(tables)
    encoded = OneHotFeatures(FINISH_NUMERIC, FINISH_BLOCKS).fit(rows)
    # A small number stands for each value, as one model belongs to each.
    values = sorted(r[0] for r in rows.select(part_col).distinct().collect())
    parts = tables.spark.createDataFrame(list(enumerate(values)), f"part int, _value {dict(rows.dtypes)[part_col]}")
    rows = encoded.transform_array(rows.join(F.broadcast(parts), F.col(part_col) == F.col("_value")), "inputs").select(
        "part", "inputs", "label", "acc_finished").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moments = part_moments(rows)
        others = {p: [q for q in moments if q != p and learns(values[p], values[q])] for p in moments}
        models = {p: regression_on(own, moments, penalty) for p, own in others.items() if own}
        if models:
            train_networks(rows, list(models.values()))
        sizes = tables.spark.createDataFrame(
            [(p, values[p], int(sum(moments[q][0] for q in others[p]))) for p in models], f"part int, {part_col} {parts.dtypes[1][1]}, train_rows long")
        scored = tables.store.write(class_chances(rows, models).withColumn("chance", F.col("chances")[1]), f"held_out_{part_col}", final=True)
    finally:
        rows.unpersist()
    return F.broadcast(sizes).join(
        scored.groupBy("part").agg(F.count(F.lit(1)).alias("test_rows"), F.avg("label").alias("finish_share"), mean_log_loss()), "part"
    ).join(roc_auc_by(scored, "part", "chance", "label"), "part").join(
        roc_auc_by(scored, "part", "acc_finished", "label", "baseline_auc"), "part")


@racing_job
def finish_season_backtest(tables: RacingTables, penalty: float = WEIGHT_PENALTY) -> DataFrame:
    """Quality of the finish model season by season, each forecast by a model that
    learned from all earlier seasons and nothing else."""
    return tables.memo(("season_backtest", penalty), lambda: part_quality(tables, "year", lambda held, other: other < held, penalty)).select(
        "year", "train_rows", "test_rows", "finish_share", "roc_auc", "baseline_auc", "log_loss")


@racing_job
def finish_circuit_holdouts(tables: RacingTables, penalty: float = WEIGHT_PENALTY) -> DataFrame:
    """Quality of the finish model at each circuit, forecast by a model that learned from all other circuits."""
    return tables.memo(("circuit_holdouts", penalty), lambda: part_quality(tables, "circuitId", lambda held, other: True, penalty)).select(
        "circuitId", "train_rows", "test_rows", "finish_share", "roc_auc", "log_loss")


@racing_job
def finish_model_added_variables(tables: RacingTables, penalty: float = WEIGHT_PENALTY) -> DataFrame:
    """Whether recent form improves the finish model: quality on the test rows of the
    ``base`` model and of one ``extended`` by the form of driver, team and circuit.

    A missing form value becomes 0 beside an input that says so, so both models use the same
    rows. They are trained together; the base model leaves the form inputs out."""

    def build() -> DataFrame:
        rows = stored_finish_tables(tables)
        encoder = OneHotFeatures(FINISH_NUMERIC, FINISH_BLOCKS).fit(rows.where(F.col("split") == "train"))
        form = entry_form_features(tables).select("resultId", *FORM_COLUMNS)
        added = [f(F.col(c)) for c in FORM_COLUMNS for f in (
            lambda x: F.coalesce(x.cast("double"), F.lit(0.0)), lambda x: x.isNull().cast("double"))]
        encoded = encoder.transform_array(rows.join(form, "resultId", "left"), "_known").select(
            F.when(F.col("split") == "train", 0).otherwise(1).alias("part"), F.concat("_known", F.array(*added)).alias("inputs"), "label"
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            moments = part_moments(encoded)
            extended = regression_on([0], moments, penalty)
            known = np.arange(len(extended.scale)) < len(extended.scale) - len(added)
            models = {"base": replace(extended, scale=extended.scale * known), "extended": extended}
            train_networks(encoded, list(models.values()))
            scored = [class_chances(encoded, {1: model}).select(
                F.lit(name).alias("variables"), "label", F.col("chances")[1].alias("chance")) for name, model in models.items()]
            scored = tables.store.write(scored[0].unionByName(scored[1]), "added_variables_scores", final=True)
        finally:
            encoded.unpersist()
        return scored.groupBy("variables").agg(
            F.lit(int(moments[0][0])).cast("long").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"), mean_log_loss()
        ).join(roc_auc_by(scored, "variables", "chance", "label"), "variables").select(
            "variables", "train_rows", "test_rows", "roc_auc", "log_loss")

    return tables.memo(("added_variables", penalty), build)
