"""Datasets compared with plain Python over the same rows, stored validation
tables, plans of the lap jobs, and the options of single jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from pitwall.plans import datasets, entries, features, laps, reports
from pitwall.sources.schemas import RACING_TABLES
from pitwall.sources.tables import RacingTables, read_table


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return RacingTables(spark, sf001)


def test_schema_report_lists_declared_columns(tables):
    rows = {(r["table"], r["position"]): (r["column"], r["type"]) for r in entries.schema_report(tables).collect()}
    assert len(rows) == 69
    assert rows["races", 1] == ("raceId", "bigint") and rows["races", 6] == ("date", "date")


def test_random_split_covers_all_rows(tables):
    parts = {r["split"]: r for r in datasets.finish_random_split(tables, 0.5, 7).collect()}
    total = features.finish_features(tables).count()
    assert set(parts) == {"train", "test"}
    assert sum(r["row_count"] for r in parts.values()) == total
    assert all(r["share"] == pytest.approx(r["row_count"] / total) for r in parts.values())


def test_binned_area_is_close_to_the_exact_one(spark, sf01):
    exact = datasets.baseline_roc_auc(spark, sf01).first()
    binned = datasets.finish_roc_auc_binned(spark, sf01).first()
    assert abs(binned["roc_auc"] - exact["roc_auc"]) <= 0.01
    assert binned[1:] == exact[1:]


def test_encoded_features_match_the_feature_rows(tables):
    names = datasets.finish_encoding(tables).names
    source = {r["resultId"]: r for r in datasets.finish_split_rows(tables).collect()}
    seen = 0
    for row in datasets.finish_encoded_features(tables).where("source = 'entry'").collect():
        entry = source[row["resultId"]]
        hot = {f"circuit_{entry['circuitId']}", f"nationality_{entry['nationality']}"}
        expected = [float(entry[n]) if n in datasets.FINISH_NUMERIC else float(n in hot) for n in names]
        assert row["features"] == pytest.approx(expected)
        seen += 1
    assert seen == len(source) > 0


def test_indicators_mark_the_value_of_each_row(tables):
    slots = {(r["column"], r["index"]): r["value"] for r in datasets.indicator_slots(tables).collect()}
    rows = datasets.pit_indicator_columns(tables).collect()
    assert len(rows) == features.pit_features(tables).count() > 0
    for row in rows:
        for column in datasets.PIT_INDICATOR_COLUMNS:
            vector = row[f"{column}_indicators"]
            assert list(vector.values) == [1.0]
            assert slots[column, int(vector.indices[0])] == str(row[column])


def test_multiclass_dataset_matches_the_pit_rows(tables):
    source = {r["resultId"]: r for r in features.pit_features(tables).collect()}
    nations = sorted({r["nationality"] for r in source.values()})
    counts: dict[int, int] = {}
    for r in source.values():
        counts[r["N_stop"]] = counts.get(r["N_stop"], 0) + 1
    classes = sorted(counts, key=lambda c: (-counts[c], c))
    rows = datasets.pit_multiclass_dataset(tables).collect()
    assert len(rows) == len(source) > 0
    for row in rows:
        entry = source[row["resultId"]]
        numbers = [float(entry[c]) for c in datasets.PIT_NUMERIC]
        assert row["features"] == pytest.approx(numbers + [float(n == entry["nationality"]) for n in nations])
        assert row["target"] == entry["N_stop"] and classes[row["target_index"]] == entry["N_stop"]
    with pytest.raises(ValueError):
        datasets.pit_multiclass_dataset(tables, max_size=len(nations) - 1)


def test_validation_tables_split_the_results(spark, odd):
    tables = RacingTables(spark, odd)
    reasons = reports.results_validation(tables).collect()
    clean, failed = tables.store.read("results_clean"), tables.store.read("results_quarantine")
    ids = {r["resultId"] for r in tables.race_results.select("resultId").collect()}
    bad = {r["resultId"] for r in reasons if r["reason"] != "repeat"}
    kept = [r["resultId"] for r in clean.select("resultId").collect()]
    assert len(kept) == len(set(kept)) and set(kept) == ids - bad
    assert {r["resultId"] for r in failed.select("resultId").collect()} == {r["resultId"] for r in reasons}
    assert set(tables.race_results.columns) <= set(failed.columns)


@pytest.mark.parametrize("job", [laps.pit_lap_cost, laps.safety_car_laps])
def test_lap_jobs_shuffle_the_laps_once(spark, sf001, job):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # One more exchange belongs to the pit stops, where the job reads them.
    assert plan.count("Exchange hashpartitioning") == (2 if job is laps.pit_lap_cost else 1), plan


def test_jobs_read_csv_folders(spark, sf001, tmp_path):
    for name in RACING_TABLES:
        # Spark would trim spaces at the end of values otherwise.
        read_table(spark, sf001, name).write.options(header=True, ignoreTrailingWhiteSpace=False).csv(f"{tmp_path}/{name}.csv")
    assert rows_of(features.pit_features(spark, str(tmp_path), fmt="csv")) == rows_of(features.pit_features(spark, sf001))


def test_candidates_can_be_limited_to_an_entry_list(spark, tables):
    everyone = features.race_candidates(tables)
    some = everyone.select("driverId").distinct().orderBy("driverId").limit(3)
    entered = {r[0] for r in some.collect()}
    chosen = features.race_candidates(tables, entrants=spark.createDataFrame([(d,) for d in entered], "driverId long"))
    assert rows_of(chosen) == rows_of(everyone.where(F.col("driverId").isin(*entered)))


def test_races_without_recorded_stops_can_be_left_out(tables):
    recorded = {r[0] for r in tables.pit_stops.select("raceId").distinct().collect()}
    every = features.pit_features(tables)
    assert rows_of(features.pit_features(tables, recorded_only=True)) == rows_of(every.where(F.col("raceId").isin(*recorded)))
