"""Hand-made cases with exact answers for the edge semantics of the operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from pitwall.functions.columns import (
    age_in_years,
    clean_measure,
    is_lap_time_text,
    lap_time_ms,
    parse_dmy_date,
    split_bucket,
)
from pitwall.operators import metrics, splits
from pitwall.operators.encoding import OneHotFeatures, VocabularyTooLarge, category_index, vocabulary
from pitwall.operators.running import blocked_running_sum, block_of_integer


def test_running_sum_ties_inclusive_and_exclusive(spark):
    rows = [(1, 1, 1, 1), (1, 2, 2, 1), (1, 3, 2, 1), (1, 4, 3, 0), (2, 5, 1, 1)]
    df = spark.createDataFrame(rows, "k long, id long, o long, v int")
    for inclusive, expected in [(True, {1: 1, 2: 3, 3: 3, 4: 3, 5: 1}), (False, {1: 0, 2: 1, 3: 1, 4: 3, 5: 0})]:
        staged = df.withColumn("b", block_of_integer("o", 2))
        out = blocked_running_sum(staged, ["k"], "b", "o", "v", "acc", inclusive)
        assert {r["id"]: r["acc"] for r in out.collect()} == expected


def test_running_sum_does_not_depend_on_block_width(spark):
    # One hot key holding most rows, plus a few others.
    rows = [(1 if i % 10 else i, i, i % 37, (i * 7) % 3 % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, id long, o long, v int")
    results = []
    for width in (1, 5, 1000):
        out = blocked_running_sum(df.withColumn("b", block_of_integer("o", width)), ["k"], "b", "o", "v", "acc", False)
        results.append(sorted((r["id"], r["acc"]) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    # Brute force: rows of the same key with a smaller order value.
    brute = sorted(
        (i, sum(v for (k2, _, o2, v) in rows if k2 == k and o2 < o)) for (k, i, o, _) in rows
    )
    assert results[0] == brute


def test_day_month_year_dates(spark):
    values = ["7/1/1985", "07/01/1985", "1899-08-03", "31/2/1990", "7/1/85", "", None, " 7/1/1985", "7/1/1985 "]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(parse_dmy_date("d")).collect()]
    assert got[:2] == [dt.date(1985, 1, 7)] * 2
    assert got[2:] == [None] * 7


def test_age_rounds_to_nearest_year(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1), dt.date(2010, 7, 1)), (dt.date(2000, 1, 1), dt.date(2010, 6, 1))], "b date, d date")
    assert [r[0] for r in df.select(age_in_years("b", "d")).collect()] == [11.0, 10.0]


def test_clean_measure_keeps_null_and_token_apart(spark):
    df = spark.createDataFrame([("NA",), (None,), ("12",), ("7.5",), ("x",)], "m string")
    assert [r[0] for r in df.select(clean_measure("m")).collect()] == [-1.0, None, 12.0, 7.5, None]


def test_lap_time_text(spark):
    df = spark.createDataFrame([("1:41.725",), ("12:01.001",), ("1:02:03.004",), ("41.725",), (None,)], "t string")
    got = df.select(lap_time_ms("t"), is_lap_time_text("t")).collect()
    assert [r[0] for r in got] == [101725, 721001, 3723004, None, None]
    assert [r[1] for r in got] == [True, True, True, False, False]


def test_split_bucket_is_the_portable_hash(spark):
    ids = [0, 1, 2, 999, 1000003, 123456789012]
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    got = [r[0] for r in df.select(split_bucket("k")).collect()]
    P = 1000003
    expected = [(((i % P) * (i % P) % P * 7919 + (i % P) * 104729 + 123) % P) % 1000 for i in ids]
    assert got == expected


def test_splits_survive_repartitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = splits.train_test_split(df, "k").select("k", "split", "fold")
    b = splits.train_test_split(df.repartition(17), "k").select("k", "split", "fold")
    assert sorted(a.collect()) == sorted(b.collect())
    parts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert sum(parts.values()) == 5000 and 0.65 < parts["train"] / 5000 < 0.75
    three = splits.three_way_split(df, "k").groupBy("split").count().collect()
    assert sum(r["count"] for r in three) == 5000


def test_confusion_metrics_from_counts(spark):
    # TP 4, FP 1, FN 2, TN 6.
    rows = [(1, 1)] * 4 + [(1, 0)] * 1 + [(0, 1)] * 2 + [(0, 0)] * 6
    df = spark.createDataFrame(rows, "p int, y int")
    assert metrics.hard_roc_auc(df, "p", "y").first()["hard_roc_auc"] == pytest.approx(0.761905, abs=1e-6)
    assert metrics.hard_pr_auc(df, "p", "y").first()["pr_auc"] == pytest.approx(0.743590, abs=1e-6)
    assert metrics.accuracy(df, "p", "y").first()["accuracy"] == pytest.approx(0.769231, abs=1e-6)
    report = {r["class"]: r for r in metrics.class_report(df, "p", "y").collect()}
    assert report[1.0]["precision"] == pytest.approx(0.8) and report[1.0]["recall"] == pytest.approx(0.666667, abs=1e-6)
    assert report[1.0]["f1"] == pytest.approx(0.727273, abs=1e-6)
    assert report[0.0]["precision"] == pytest.approx(0.75) and report[0.0]["recall"] == pytest.approx(0.857143, abs=1e-6)
    assert report[0.0]["f1"] == pytest.approx(0.8, abs=1e-6)


def test_roc_auc_matches_brute_force_and_mllib(spark):
    rows = [(float((i * 37) % 23), int((i * 11) % 7 < 3)) for i in range(600)]
    df = spark.createDataFrame(rows, "s double, y int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    brute = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    for blocks in (1, 3, 1000):
        assert metrics.roc_auc(df, "s", "y", blocks).first()["roc_auc"] == pytest.approx(brute, abs=1e-12)
    vec = df.withColumn("raw", array_to_vector(F.array(-F.col("s"), F.col("s")))).withColumn("label", F.col("y").cast("double"))
    mllib = BinaryClassificationEvaluator(rawPredictionCol="raw", numBins=0).evaluate(vec)
    assert mllib == pytest.approx(brute, abs=1e-9)
    assert metrics.binned_roc_auc(df, "s", "y").first()["roc_auc"] == pytest.approx(brute, abs=0.01)


def test_roc_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "s double, y int")
    row = metrics.roc_auc(df, "s", "y").first()
    assert row["roc_auc"] is None and row["positives"] == 2 and row["negatives"] == 0


def test_category_index_orders_ties_as_text(spark):
    df = spark.createDataFrame([(2,), (10,), (9,), (9,)], "c int")
    got = {r["value"]: r["index"] for r in category_index(df, ["c"]).collect()}
    assert got == {"9": 0, "10": 1, "2": 2}


def test_one_hot_keeps_unseen_values_as_zeros(spark):
    train = spark.createDataFrame([(1.0, 2), (1.0, 10), (1.0, 9), (1.0, 9)], "x double, c int")
    enc = OneHotFeatures(["x"], {"c": "c"}).fit(train)
    assert enc.names == ["x", "c_9", "c_10", "c_2"]
    test = spark.createDataFrame([(0.0, 2), (0.0, 77)], "x double, c int")
    got = [r["features"] for r in enc.transform_array(test).orderBy("c").collect()]
    assert got == [[0.0, 0.0, 0.0, 1.0], [0.0, 0.0, 0.0, 0.0]]


def test_vocabulary_cap_and_binary_order(spark):
    df = spark.createDataFrame([("British",), ("british",), ("British ",), ("Argentine",)], "n string")
    assert [r["value"] for r in vocabulary(df, "n").orderBy("position").collect()] == [
        "Argentine", "British", "British ", "british"
    ]
    with pytest.raises(VocabularyTooLarge):
        vocabulary(df, "n", max_size=3)


def test_plans_run_no_python_udfs(spark, sf001):
    from pitwall.plans import entries, features, laps, reports

    for job in (features.finish_features, features.pit_features, features.race_candidates,
                laps.lap_time_summary, reports.results_validation, entries.running_finishes):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_ordered_index_matches_a_full_sort(spark):
    from pitwall.operators.encoding import ordered_index

    # A skewed group ("a" holds four fifths of the rows) spread over many partitions.
    rows = [("a" if i % 5 else "b", i % 97, f"v{i:05d}") for i in range(20000)]
    df = spark.createDataFrame(rows, "g string, f int, v string").repartition(13)
    got = {(r["g"], r["v"]): r["index"] for r in ordered_index(df, "g", [F.desc("f"), F.asc("v")]).collect()}
    expected = {}
    for g in "ab":
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({(g, r[2]): i for i, r in enumerate(ordered)})
    assert got == expected


def test_one_hot_has_no_limit_on_values(spark):
    train = spark.range(1001).select(F.lit(1.0).alias("x"), F.col("id").alias("c"))
    enc = OneHotFeatures(["x"], {"c": "c"}).fit(train)
    assert enc.width == 1002
    rows = enc.transform(train).select("c", "features").collect()
    assert all(r["features"][1 + enc.vocabularies["c"].index(str(r["c"]))] == 1.0 for r in rows[::50])
    assert {r["features"].numNonzeros() for r in rows} == {2}


def test_any_number_of_target_classes(spark):
    from pitwall.operators.models import class_indices

    rows = spark.range(1500).unionByName(spark.range(7, 8))
    assert class_indices(rows, "id") == [7, *[i for i in range(1500) if i != 7]]
