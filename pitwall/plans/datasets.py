"""Model-ready datasets: splits, class balance, encodings and baselines.

The finish task splits its feature rows 70/30 by a hash of resultId, with
five folds on the training part; the pit-stop task splits 37.5/37.5/25 into
train, validation and test by the same hash. Encoders are fitted on
training rows only and reused for test rows and for the candidates of an
unrun race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators import metrics, splits
from pitwall.operators.encoding import (
    DEFAULT_MAX_VOCABULARY,
    OneHotFeatures,
    VocabularyTooLarge,
    category_index,
    indicator_vectors,
    lookup,
    one_hot_array,
    value_counts,
    vocabulary,
)
from pitwall.plans.base import racing_job
from pitwall.plans.entries import DEFAULT_RACE_NAME, with_entries
from pitwall.plans.features import (
    TARGET_CIRCUIT,
    TARGET_YEAR,
    finish_feature_rows,
    pit_feature_rows,
    race_candidate_rows,
)
from pitwall.sources.tables import RacingTables

FINISH_CATEGORY_COLUMNS = ["raceId", "circuitId", "year", "round", "nationality"]
FINISH_NUMERIC = ["acc_finished", "age", "year", "round"]
FINISH_BLOCKS = {"circuitId": "circuit", "nationality": "nationality"}
PIT_NUMERIC = ["year", "round", "acc_finished", "age"]
PIT_INDICATOR_COLUMNS = ["nationality", "raceId", "circuitId", "N_stop"]
HAS_FINISHED_BEFORE = "has_finished_before"


# ---------------------------------------------------------------------------
# Splits
# ---------------------------------------------------------------------------


def finish_split_rows(tables: RacingTables, race_name: str = DEFAULT_RACE_NAME) -> DataFrame:
    """Finish features with bucket, split and fold."""
    return tables.memo(
        ("finish_split_rows", race_name),
        lambda: splits.train_test_split(finish_feature_rows(tables, race_name, False), "resultId"),
    )


def pit_split_rows(tables: RacingTables) -> DataFrame:
    """Pit features with bucket and a train / validation / test split."""
    return tables.memo(
        "pit_split_rows", lambda: splits.three_way_split(pit_feature_rows(tables, False), "resultId")
    )


def stored_finish_tables(tables: RacingTables) -> DataFrame:
    """Write the finish feature table (with split and bucket), its training
    and test parts and the career totals, or find them stored; later steps
    start from the stored feature table."""

    def build() -> DataFrame:
        from pitwall.plans.entries import career_totals

        store = tables.store
        features = store.table("finish_features", lambda: finish_split_rows(tables))
        store.table("finish_train", lambda: features.where(F.col("split") == "train"))
        store.table("finish_test", lambda: features.where(F.col("split") == "test"))
        store.table("career_finishes", lambda: career_totals(tables))
        return tables.pin(("finish_split_rows", DEFAULT_RACE_NAME), features)

    return tables.memo("stored_finish_tables", build)


def stored_pit_features(tables: RacingTables) -> DataFrame:
    """Write the pit feature table, or find it stored; later steps start from it."""

    def build() -> DataFrame:
        stored = tables.store.table("pit_features", lambda: pit_feature_rows(tables, False))
        return tables.pin(("pit_features", False), stored)

    return tables.memo("stored_pit_features", build)


@racing_job
def finish_train_test_split(tables: RacingTables) -> DataFrame:
    """Repeatable 70/30 split of the finish rows with five folds on training rows."""
    return finish_split_rows(tables).select("resultId", "label", "bucket", "split", "fold")


@racing_job
def finish_random_split(tables: RacingTables, train_share: float = 0.7, seed: int = 123) -> DataFrame:
    """Sizes of a seeded random 70/30 split of the finish rows."""
    rows = splits.random_split(finish_feature_rows(tables, DEFAULT_RACE_NAME, False), train_share, seed)
    return splits.part_sizes(rows)


@racing_job
def circuit_holdout_split(tables: RacingTables, circuit: int = TARGET_CIRCUIT) -> DataFrame:
    """Every finish row at ``circuit`` as the test set, the rest for training."""
    rows = finish_feature_rows(tables, DEFAULT_RACE_NAME, False)
    return splits.holdout_split(rows, F.col("circuitId") == F.lit(circuit)).select(
        "resultId", "circuitId", "label", "split"
    )


@racing_job
def pit_three_way_split(tables: RacingTables) -> DataFrame:
    """Repeatable 25% test split of the pit rows, the rest halved into train and validation."""
    return pit_split_rows(tables).select("resultId", "N_stop", "bucket", "split")


# ---------------------------------------------------------------------------
# Class balance
# ---------------------------------------------------------------------------


def _balance(df: DataFrame, by: str) -> DataFrame:
    total = df.agg(F.count(F.lit(1))).scalar()
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows")).select(
        by, "rows", F.try_divide(F.col("rows").cast("double"), total.cast("double")).alias("share")
    )


@racing_job
def finish_class_balance(tables: RacingTables) -> DataFrame:
    """Finish rows and share per label."""
    return _balance(finish_feature_rows(tables, DEFAULT_RACE_NAME, False), "label")


@racing_job
def pit_class_balance(tables: RacingTables) -> DataFrame:
    """Pit rows and share per stop count."""
    return _balance(pit_feature_rows(tables, False), "N_stop")


# ---------------------------------------------------------------------------
# Baseline rule: "has finished before"
# ---------------------------------------------------------------------------


def finish_test_rows(tables: RacingTables) -> DataFrame:
    return finish_split_rows(tables).where(F.col("split") == F.lit("test")).withColumn(
        HAS_FINISHED_BEFORE, (F.col("acc_finished") >= 1).cast("int")
    )


@racing_job
def baseline_roc_auc(tables: RacingTables) -> DataFrame:
    """Exact ROC area of earlier finishes as a score on held-out finish rows."""
    rows = finish_test_rows(tables).withColumn("_score", F.col("acc_finished").cast("double"))
    return metrics.roc_auc(rows, "_score", "label")


@racing_job
def finish_roc_auc_binned(tables: RacingTables, bins: int = 1000) -> DataFrame:
    """ROC area of earlier finishes with scores grouped into at most ``bins`` ranges."""
    rows = finish_test_rows(tables).withColumn("_score", F.col("acc_finished").cast("double"))
    return metrics.binned_roc_auc(rows, "_score", "label", bins)


@racing_job
def baseline_hard_roc_auc(tables: RacingTables) -> DataFrame:
    """ROC area (balanced accuracy) of the 0/1 rule 'has finished before'."""
    return metrics.hard_roc_auc(finish_test_rows(tables), HAS_FINISHED_BEFORE, "label")


@racing_job
def baseline_pr_auc(tables: RacingTables) -> DataFrame:
    """Precision-recall area of the 0/1 rule 'has finished before'."""
    return metrics.hard_pr_auc(finish_test_rows(tables), HAS_FINISHED_BEFORE, "label")


@racing_job
def baseline_accuracy(tables: RacingTables) -> DataFrame:
    """Accuracy of the 0/1 rule 'has finished before' on held-out rows."""
    return metrics.accuracy(finish_test_rows(tables), HAS_FINISHED_BEFORE, "label")


@racing_job
def baseline_class_report(tables: RacingTables) -> DataFrame:
    """Per-class precision, recall and F1 of the 0/1 rule 'has finished before'."""
    return metrics.class_report(finish_test_rows(tables), HAS_FINISHED_BEFORE, "label")


# ---------------------------------------------------------------------------
# Encodings
# ---------------------------------------------------------------------------


def finish_training_rows(tables: RacingTables) -> DataFrame:
    return finish_split_rows(tables).where(F.col("split") == F.lit("train"))


@racing_job
def category_indices(tables: RacingTables) -> DataFrame:
    """Index of every race, circuit, season, round and nationality value in
    the finish training rows, by falling frequency."""
    return category_index(finish_training_rows(tables), FINISH_CATEGORY_COLUMNS)


def finish_encoding(tables: RacingTables) -> OneHotFeatures:
    """Numeric features plus circuit and nationality blocks, fitted on training rows."""
    return tables.memo(
        "finish_encoding",
        lambda: OneHotFeatures(list(FINISH_NUMERIC), dict(FINISH_BLOCKS)).fit(finish_training_rows(tables)),
    )


def finish_model_rows(tables: RacingTables) -> DataFrame:
    """Entry rows (with split and fold) and candidate rows, with a features vector."""

    def build() -> DataFrame:
        entries = finish_split_rows(tables).select(
            F.lit("entry").alias("source"), "resultId", "driverId", "raceId",
            F.col("label").cast("double").alias("label"), "split", "fold",
            *FINISH_NUMERIC, "circuitId", "nationality",
        )
        candidates = race_candidate_rows(tables, TARGET_CIRCUIT, TARGET_YEAR, False).select(
            F.lit("candidate").alias("source"), F.lit(None).cast("bigint").alias("resultId"),
            "driverId", "raceId", F.col("label").cast("double").alias("label"),
            F.lit(None).cast("string").alias("split"), F.lit(None).cast("int").alias("fold"),
            *FINISH_NUMERIC, "circuitId", "nationality",
        )
        return finish_encoding(tables).transform(entries.unionByName(candidates))

    return tables.memo("finish_model_rows", build)


@racing_job
def finish_encoded_features(tables: RacingTables) -> DataFrame:
    """Feature array per finish row and candidate: earlier finishes, age,
    season, round, then one-hot circuit and nationality slots."""
    from pyspark.ml.functions import vector_to_array

    return finish_model_rows(tables).select(
        "source", "resultId", "driverId", "label", "split",
        vector_to_array(F.col("features")).alias("features"),
    )


@racing_job
def category_vocabulary(tables: RacingTables, max_size: int = DEFAULT_MAX_VOCABULARY) -> DataFrame:
    """Distinct nationalities of the pit rows in binary order, refused above ``max_size``."""
    return vocabulary(pit_feature_rows(tables, False), "nationality", max_size)


@racing_job
def pit_indicator_columns(tables: RacingTables) -> DataFrame:
    """Pit rows with a sparse vector of 0/1 indicators for each of nationality,
    race, circuit and stop count; ``indicator_slots`` names the slots."""
    return indicator_vectors(pit_feature_rows(tables, False), PIT_INDICATOR_COLUMNS)[0]


@racing_job
def indicator_slots(tables: RacingTables) -> DataFrame:
    """Which value each slot of the pit indicators stands for."""
    return indicator_vectors(pit_feature_rows(tables, False), PIT_INDICATOR_COLUMNS)[1]


def pit_dataset_rows(tables: RacingTables, max_size: int = DEFAULT_MAX_VOCABULARY) -> DataFrame:
    """Pit split rows with features array, target and target_index."""

    def build() -> DataFrame:
        rows = pit_split_rows(tables)
        # Both value lists come from one pass over the feature rows.
        counts = value_counts(rows, ["nationality", "N_stop"]).persist()
        try:
            nations = [r["value"] for r in counts.where(F.col("column") == "nationality").limit(max_size + 1).collect()]
            stops = counts.where(F.col("column") == "N_stop").collect()
        finally:
            counts.unpersist()
        if len(nations) > max_size:
            raise VocabularyTooLarge(f"nationality has more than {max_size} distinct values")
        nations.sort()
        classes = [r["value"] for r in sorted(stops, key=lambda r: (-r["frequency"], int(r["value"])))]
        features = F.concat(
            F.array(*[F.col(c).cast("double") for c in PIT_NUMERIC]),
            one_hot_array(lookup(nations, "nationality"), len(nations)),
        )
        target_index = lookup(classes, "N_stop")
        return rows.select(
            "resultId", "split", "bucket", features.alias("features"),
            F.col("N_stop").alias("target"), target_index.cast("int").alias("target_index"),
        )

    return tables.memo(("pit_dataset_rows", max_size), build)


@racing_job
def pit_multiclass_dataset(tables: RacingTables, max_size: int = DEFAULT_MAX_VOCABULARY) -> DataFrame:
    """Per pit row: season, round, earlier finishes, age and a nationality
    one-hot as an array; the stop count and its class index."""
    return pit_dataset_rows(tables, max_size).select("resultId", "features", "target", "target_index")


@racing_job
def pit_prior_log_loss(tables: RacingTables) -> DataFrame:
    """Test log loss and accuracy of predicting the training stop-count frequencies."""
    rows = pit_split_rows(tables)
    train = rows.where(F.col("split").isin("train", "validation"))
    test = rows.where(F.col("split") == F.lit("test"))
    total = train.agg(F.count(F.lit(1))).scalar()
    prior = train.groupBy("N_stop").agg(
        F.try_divide(F.count(F.lit(1)).cast("double"), total.cast("double")).alias("_p")
    )
    top = prior.orderBy(F.desc("_p"), F.asc("N_stop")).limit(1).select("N_stop").scalar()
    # One row per stop-count class; the planner broadcasts it when small.
    scored = test.join(prior, "N_stop", "left")
    return scored.agg(
        F.avg(metrics.clipped_log_loss(F.col("_p"))).alias("log_loss"),
        F.avg((F.col("N_stop") == top).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    )


# ---------------------------------------------------------------------------
# SQL statements of the same results, used to test the jobs.
# ---------------------------------------------------------------------------

_BUCKET_SQL = (
    "CAST(((((resultId % 1000003) * (resultId % 1000003)) % 1000003) * 7919 "
    "+ (resultId % 1000003) * 104729 + 123) % 1000003 % 1000 AS INTEGER)"
)
_FINISH_ROWS_CTE = (
    "finish_rows AS (SELECT resultId, circuitId, driverId, year, date, raceId, round, acc_finished, age, "
    "coalesce(nationality, 'unknown') AS nationality, label, "
    f"{_BUCKET_SQL} AS bucket FROM history "
    "WHERE year IN (SELECT year FROM seasons) AND age IS NOT NULL)"
)
_TEST_ROWS_CTE = (
    "test_rows AS (SELECT *, CAST(acc_finished >= 1 AS INTEGER) AS pred "
    "FROM finish_rows WHERE bucket >= 700)"
)
_COUNTS_CTE = (
    "counts AS (SELECT count(*) FILTER (WHERE pred = 1 AND label = 1) AS tp, "
    "count(*) FILTER (WHERE pred = 1 AND label = 0) AS fp, "
    "count(*) FILTER (WHERE pred = 0 AND label = 1) AS fn, "
    "count(*) FILTER (WHERE pred = 0 AND label = 0) AS tn FROM test_rows)"
)

FINISH_TRAIN_TEST_SPLIT_SQL = with_entries(
    """
SELECT resultId, label, bucket, CASE WHEN bucket < 700 THEN 'train' ELSE 'test' END AS split,
       CAST(CASE WHEN bucket < 700 THEN bucket % 5 END AS INTEGER) AS fold
FROM finish_rows
""",
    _FINISH_ROWS_CTE,
)

CIRCUIT_HOLDOUT_SPLIT_SQL = with_entries(
    "SELECT resultId, circuitId, label, CASE WHEN circuitId = 24 THEN 'test' ELSE 'train' END AS split "
    "FROM finish_rows",
    _FINISH_ROWS_CTE,
)

FINISH_CLASS_BALANCE_SQL = with_entries(
    "SELECT label, count(*) AS rows, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM finish_rows) AS share "
    "FROM finish_rows GROUP BY label",
    _FINISH_ROWS_CTE,
)

_PIT_ROWS_CTE = (
    "pit_rows AS (SELECT h.resultId, h.nationality, coalesce(p.n, 0) AS N_stop, "
    f"{_BUCKET_SQL.replace('resultId', 'h.resultId')} AS bucket "
    "FROM history h LEFT JOIN (SELECT raceId, driverId, count(DISTINCT stop) AS n FROM pit_stops "
    "GROUP BY raceId, driverId) p ON p.raceId = h.raceId AND p.driverId = h.driverId "
    "WHERE h.age IS NOT NULL AND h.nationality IS NOT NULL)"
)

PIT_CLASS_BALANCE_SQL = with_entries(
    "SELECT CAST(N_stop AS BIGINT) AS N_stop, count(*) AS rows, "
    "CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM pit_rows) AS share FROM pit_rows GROUP BY N_stop",
    _PIT_ROWS_CTE,
)

PIT_THREE_WAY_SPLIT_SQL = with_entries(
    """
SELECT resultId, CAST(N_stop AS BIGINT) AS N_stop, bucket,
       CASE WHEN bucket < 250 THEN 'test' WHEN bucket < 625 THEN 'train' ELSE 'validation' END AS split
FROM pit_rows
""",
    _PIT_ROWS_CTE,
)

BASELINE_ROC_AUC_SQL = with_entries(
    """
SELECT CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
         (SELECT sum(CASE WHEN a.acc_finished > b.acc_finished THEN 1.0
                          WHEN a.acc_finished = b.acc_finished THEN 0.5 ELSE 0.0 END)
          FROM test_rows a JOIN test_rows b ON a.label = 1 AND b.label = 0)
         / (sum(label) * sum(1 - label)) END AS roc_auc,
       CAST(sum(label) AS BIGINT) AS positives, CAST(sum(1 - label) AS BIGINT) AS negatives
FROM test_rows
""",
    _FINISH_ROWS_CTE,
    _TEST_ROWS_CTE,
)

BASELINE_HARD_ROC_AUC_SQL = with_entries(
    """
SELECT (coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) + coalesce(CAST(tn AS DOUBLE) / nullif(tn + fp, 0), 0)) / 2
           AS hard_roc_auc, tp, fp, fn, tn
FROM counts
""",
    _FINISH_ROWS_CTE,
    _TEST_ROWS_CTE,
    _COUNTS_CTE,
)

BASELINE_PR_AUC_SQL = with_entries(
    """
SELECT r * p + (1 - r) * (p + b) / 2 AS pr_auc, p AS precision, r AS recall
FROM (SELECT coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS p,
             coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS r,
             coalesce(CAST(tp + fn AS DOUBLE) / nullif(tp + fp + fn + tn, 0), 0) AS b FROM counts)
""",
    _FINISH_ROWS_CTE,
    _TEST_ROWS_CTE,
    _COUNTS_CTE,
)

BASELINE_ACCURACY_SQL = with_entries(
    "SELECT CAST(count(*) FILTER (WHERE pred = label) AS DOUBLE) / nullif(count(*), 0) AS accuracy, "
    "count(*) AS test_rows FROM test_rows",
    _FINISH_ROWS_CTE,
    _TEST_ROWS_CTE,
)

BASELINE_CLASS_REPORT_SQL = with_entries(
    """
SELECT CAST(c.label AS DOUBLE) AS class, p AS precision, r AS recall,
       coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1, support
FROM (
    SELECT t.label,
           coalesce(CAST(count(*) FILTER (WHERE t.pred = t.label) AS DOUBLE)
                    / nullif((SELECT count(*) FROM test_rows x WHERE x.pred = t.label), 0), 0) AS p,
           CAST(count(*) FILTER (WHERE t.pred = t.label) AS DOUBLE) / count(*) AS r,
           count(*) AS support
    FROM test_rows t GROUP BY t.label
) c
""",
    _FINISH_ROWS_CTE,
    _TEST_ROWS_CTE,
)

CATEGORY_INDICES_SQL = with_entries(
    """
SELECT "column", value, frequency,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY frequency DESC, value ASC) - 1 AS INTEGER) AS index
FROM (
    SELECT "column", value, count(*) AS frequency FROM (
        SELECT 'raceId' AS "column", CAST(raceId AS VARCHAR) AS value FROM train_rows
        UNION ALL SELECT 'circuitId', CAST(circuitId AS VARCHAR) FROM train_rows
        UNION ALL SELECT 'year', CAST(year AS VARCHAR) FROM train_rows
        UNION ALL SELECT 'round', CAST(round AS VARCHAR) FROM train_rows
        UNION ALL SELECT 'nationality', nationality FROM train_rows
    ) GROUP BY "column", value
)
""",
    _FINISH_ROWS_CTE,
    "train_rows AS (SELECT * FROM finish_rows WHERE bucket < 700)",
)

CATEGORY_VOCABULARY_SQL = with_entries(
    """
SELECT CAST(row_number() OVER (ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS position, value
FROM (SELECT DISTINCT nationality AS value FROM pit_rows)
""",
    _PIT_ROWS_CTE,
)

PIT_PRIOR_LOG_LOSS_SQL = with_entries(
    """
SELECT avg(-ln(greatest(coalesce(p.share, 0), 1e-7))) AS log_loss,
       avg(CASE WHEN t.N_stop = (SELECT N_stop FROM prior ORDER BY share DESC, N_stop LIMIT 1) THEN 1.0 ELSE 0.0 END)
           AS accuracy,
       count(*) AS test_rows
FROM pit_rows t LEFT JOIN prior p ON p.N_stop = t.N_stop
WHERE t.bucket < 250
""",
    _PIT_ROWS_CTE,
    "prior AS (SELECT N_stop, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM pit_rows WHERE bucket >= 250) AS share "
    "FROM pit_rows WHERE bucket >= 250 GROUP BY N_stop)",
)
