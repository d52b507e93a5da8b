"""Stored outputs follow the source files, and checks read every value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.functions.columns import DIGITS_PATTERN, clean_measure, lap_time_ms
from pitwall.operators.encoding import indicator_vectors
from pitwall.plans import datasets, entries, features, reports
from pitwall.sources.schemas import RACING_SCHEMAS
from pitwall.sources.tables import RacingTables
from racing_case import write_case


def add_result(spark, folder: str, result_id: int) -> None:
    """Append a result, made up for the test, of the first driver in race 3."""
    values = dict(resultId=result_id, raceId=3, driverId=1, statusId=1, milliseconds="5650000", constructorId=1, laps=50,
                  points=0.0, positionOrder=1)
    schema = RACING_SCHEMAS["race_results"]
    row = tuple(values.get(f.name) for f in schema.fields)
    spark.createDataFrame([row], schema).write.mode("append").parquet(f"{folder}/race_results.parquet")


def test_stored_outputs_follow_added_files(spark, tmp_path):
    folder = write_case(spark, str(tmp_path / "archive"))
    first = reports.results_validation(spark, folder)
    assert first.where("reason = 'repeat'").count() == 0
    before = RacingTables(spark, folder)
    assert before.fingerprint == RacingTables(spark, folder).fingerprint
    add_result(spark, folder, 20)
    assert RacingTables(spark, folder).fingerprint != before.fingerprint


def test_quarantine_holds_the_failing_rows(spark, tmp_path):
    folder = write_case(spark, str(tmp_path / "archive"))
    tables = RacingTables(spark, folder)
    reports.results_validation(tables).collect()
    failed = tables.store.read("results_quarantine").collect()
    assert [(r.resultId, r.driverId, r.reasons) for r in failed] == [(6, 3, ["unknown_status"])]
    assert {r.resultId for r in tables.store.read("results_clean").collect()} == {1, 2, 3, 4, 5, 7, 8}


def test_loading_fails_on_text_in_a_numeric_column(spark, tmp_path):
    folder = write_case(spark, str(tmp_path / "archive"))
    rows = entries.load_racing_tables(spark, folder).collect()
    assert {r["table"]: r.row_count for r in rows}["drivers"] == 4
    drivers = spark.read.parquet(f"{folder}/drivers.parquet").withColumn("driverId", F.concat(F.lit("no "), F.col("driverId").cast("string")))
    drivers.write.parquet(f"{tmp_path}/bad/drivers.parquet")
    for name in RACING_SCHEMAS:
        if name != "drivers":
            spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/bad/{name}.parquet")
    with pytest.raises(Exception, match="cannot be read"):
        entries.load_racing_tables(spark, f"{tmp_path}/bad").collect()


def test_only_decimal_text_is_a_number(spark):
    texts = ["12", " 1.5 ", "-.5e2", "NA", "12d", "0x1p3", "NaN", "Infinity", "1 2", "", None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r[0] for r in df.orderBy("k").select(clean_measure("t")).collect()] == [12, 1.5, -50, -1, *[None] * 7]
    assert [r[0] for r in spark.createDataFrame([("5\n",), ("5",)], "t string").select(F.col("t").rlike(DIGITS_PATTERN)).collect()] == [False, True]


def test_lap_times_must_end_with_their_text(spark):
    df = spark.createDataFrame([("1:02.003",), ("1:02.003\n",), ("9" * 20 + ":02.003",)], "t string")
    assert [r[0] for r in df.select(lap_time_ms("t")).collect()] == [62003, None, None]


def test_indicators_have_one_slot_per_value(spark):
    rows = [("a", k % 1500) for k in range(3000)] + [(None, 1)]
    vectors, slots = indicator_vectors(spark.createDataFrame(rows, "c string, n int"), ["c", "n"])
    names = {(r["column"], r["index"]): r["value"] for r in slots.collect()}
    found = vectors.collect()
    assert len(found) == 3001
    for row in found:
        for column in ("c", "n"):
            vector = row[f"{column}_indicators"]
            assert len(vector) == (2 if column == "c" else 1500) and vector.values.tolist() == [1.0]
            assert names[column, int(vector.indices[0])] == (None if row[column] is None else str(row[column]))


def test_pit_indicators_keep_every_row(spark, sf001):
    rows = datasets.pit_indicator_columns(spark, sf001)
    assert rows.count() == features.pit_features(spark, sf001).count()
    assert "raceId_indicators" in rows.columns
