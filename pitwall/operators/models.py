"""Model fitting on Spark.

Every fit is distributed: logistic regression and networks add up gradients
over partitions, the random forest aggregates split statistics. Only fitted
weights, parameter settings and scalar metrics reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.metrics import PROBABILITY_FLOOR
from pitwall.operators.networks import Network, class_chances, hits_and_losses, initial_weights, train_networks

DEFAULT_SEED = 123
#: Most rows that a task holds, on average, while networks are trained.
TASK_ROWS = 500_000


def positive_probability(df: DataFrame, probability: str = "probability", out: str = "p1") -> DataFrame:
    """Probability of class 1 from an MLlib probability vector."""
    return df.withColumn(out, vector_to_array(F.col(probability))[1])


def roc_evaluator(label: str = "label") -> BinaryClassificationEvaluator:
    """Exact ROC area of the class-1 probability (no down-sampling)."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=label, metricName="areaUnderROC", numBins=0
    )


def pr_evaluator(label: str = "label") -> BinaryClassificationEvaluator:
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=label, metricName="areaUnderPR", numBins=0
    )


def cross_validate(
    estimator, grid: list[dict], train: DataFrame, fold_col: str = "fold", folds: int = 5, parallelism: int = 4
):
    """K-fold cross-validation over ``grid`` (in order) with folds from
    ``fold_col``; the best mean ROC area (first on ties) is refitted on all
    rows. Returns the fitted ``CrossValidatorModel``."""
    cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=roc_evaluator(),
        foldCol=fold_col,
        numFolds=folds,
        parallelism=parallelism,
        seed=DEFAULT_SEED,
    )
    cached = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cv.fit(cached)
    finally:
        cached.unpersist()


def best_index(metrics: Sequence[float]) -> int:
    """Position of the largest metric; the first one on ties."""
    best = 0
    for i, m in enumerate(metrics):
        if m > metrics[best]:
            best = i
    return best


# ---------------------------------------------------------------------------
# Networks trained in steps
# ---------------------------------------------------------------------------


@dataclass
class NetworkRun:
    model: Network
    scaler: StandardScalerModel
    classes: list[int]
    curve: list[tuple[int, float, float | None, float]]


def class_indices(train: DataFrame, target: str) -> list[int]:
    """Target values seen in ``train`` by falling count, ties to the smaller value.

    A network has one output for each, so no more values than outputs reach the driver.
    """
    rows = train.groupBy(target).agg(F.count(F.lit(1)).alias("_n")).collect()
    return [int(r[target]) for r in sorted(rows, key=lambda r: (-r["_n"], r[target]))]


def _label_column(classes: list[int], target: str):
    mapping = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))])
    return mapping[F.col(target)]


def fit_scaler(train: DataFrame) -> StandardScalerModel:
    """Mean and deviation of each entry of the ``features`` arrays."""
    return StandardScaler(inputCol="_raw", outputCol="scaled", withMean=True, withStd=True).fit(
        train.withColumn("_raw", array_to_vector(F.col("features")))
    )


def prepare_network_rows(df: DataFrame, scaler: StandardScalerModel, classes: list[int], target: str) -> DataFrame:
    """Scaled ``inputs`` in place of ``features``, and the class ``label`` (NULL for classes unseen in training)."""
    scaled = scaler.transform(df.withColumn("_raw", array_to_vector(F.col("features"))))
    return scaled.withColumns({
        "inputs": vector_to_array(F.col("scaled"), "float32"), "label": _label_column(classes, target),
    }).drop("_raw", "scaled", "features")


def evenly_dealt(rows: DataFrame) -> DataFrame:
    """``rows`` in equal shares for all cores, since every pass over them waits for its largest
    task; kept until ``unpersist``. The files of a compact table would keep a few cores busy only."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))
    return rows.repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)


def network_scores(run: NetworkRun, df: DataFrame, target: str = "target") -> DataFrame:
    """Predicted class value, its probability and the true-class probability."""
    rows = prepare_network_rows(df, run.scaler, run.classes, target).withColumn("part", F.lit(0))
    values = F.array(*[F.lit(c).cast("bigint") for c in run.classes])
    top = F.array_max("chances")
    return class_chances(rows, {0: run.model}).select(
        "*",
        F.element_at(values, F.array_position("chances", top).cast("int")).alias("predicted_value"),
        top.alias("predicted_probability"),
        F.when(F.col("label").isNotNull(), F.element_at("chances", F.col("label") + 1)).alias("true_probability"),
    )


def train_network(
    train: DataFrame,
    hidden: Sequence[int],
    steps: int,
    target: str = "target",
    validation: DataFrame | None = None,
    iterations_per_step: int = 5,
    seed: int = DEFAULT_SEED,
    record_curve: bool = True,
) -> NetworkRun:
    """Train one network as ``train_side_by_side`` does."""
    return train_side_by_side(train, [(hidden, steps)], target, validation, iterations_per_step, seed, record_curve)[0]


def train_side_by_side(
    train: DataFrame,
    wanted: Sequence[tuple[Sequence[int], int]],
    target: str = "target",
    validation: DataFrame | None = None,
    iterations_per_step: int = 5,
    seed: int = DEFAULT_SEED,
    record_curve: bool = True,
) -> list[NetworkRun]:
    """Train fully connected softmax networks on ``features`` arrays, one for each
    (hidden layers, steps) of ``wanted``. One pass over the rows serves them all.

    Inputs are standardised with statistics of ``train`` only, and the
    output layer has one unit per class seen in ``train``. A step is
    ``iterations_per_step`` L-BFGS iterations, and goes on from the weights of
    the step before; with ``record_curve`` the training loss and training /
    validation accuracy are recorded after every step.
    """
    classes = class_indices(train, target)
    scaler = fit_scaler(train)

    def prepared(df: DataFrame) -> DataFrame:
        return evenly_dealt(prepare_network_rows(df, scaler, classes, target).select("inputs", "label"))

    train_rows = prepared(train)
    val_rows = prepared(validation) if validation is not None else None
    runs = []
    for hidden, _ in wanted:
        layers = (len(scaler.mean), *hidden, len(classes))
        runs.append(NetworkRun(Network(layers, 0.0, initial_weights(layers, seed)), scaler, classes, []))
    try:
        for step in range(1, max(steps for _, steps in wanted) + 1):
            going = [run for run, (_, steps) in zip(runs, wanted) if step <= steps]
            networks = [run.model for run in going]
            train_networks(train_rows, networks, moves=iterations_per_step)
            if record_curve:
                learned = hits_and_losses(train_rows, networks, PROBABILITY_FLOOR)
                held_out = hits_and_losses(val_rows, networks, PROBABILITY_FLOOR) if val_rows is not None else []
                for k, run in enumerate(going):
                    run.curve.append((step, learned[k][0], held_out[k][0] if held_out else None, learned[k][1]))
    finally:
        train_rows.unpersist()
        if val_rows is not None:
            val_rows.unpersist()
    return runs
