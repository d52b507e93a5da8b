"""Distributed networks, two-way effects, season tests, race outlook and CSV archives,
against direct solutions and hand-made rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.operators import models
from pitwall.operators.effects import two_way_effects
from pitwall.operators.metrics import roc_auc, roc_auc_by
from pitwall.plans import archive, backtests, laps, outlook, strength
from pitwall.sources.csv_files import read_csv, write_csv
from pitwall.sources.schemas import RACING_SCHEMAS
from pitwall.sources.tables import SchemaMismatch, read_table
from racing_case import write_case


def labelled_points(count, parts=3, seed=1):
    rng = np.random.default_rng(seed)
    inputs = rng.normal(size=(count, 4)) * [1, 5, 0.1, 1] + [0, 40, 0, 0]
    labels = (inputs[:, 0] + rng.normal(size=count) > 0).astype(int) + (inputs[:, 1] > 44)
    return inputs, labels, np.arange(count) % parts


def as_rows(spark, inputs, labels, parts):
    rows = [(x.tolist(), int(y), int(p)) for x, y, p in zip(inputs, labels, parts)]
    return spark.createDataFrame(rows, "inputs array<double>, label int, part int").repartition(5)


def exact_effects(results, penalty):
    """Effects by a direct solution: ``results`` are (first, second, value)."""
    slots = {k: i for i, k in enumerate(sorted({("a", r[0]) for r in results} | {("b", r[1]) for r in results}))}
    design = np.zeros((len(results), len(slots)))
    for row, (a, b, _) in zip(design, results):
        row[slots["a", a]] = row[slots["b", b]] = 1
    solved = np.linalg.solve(design.T @ design + penalty * np.eye(len(slots)), design.T @ np.array([r[2] for r in results]))
    return {k: solved[i] for k, i in slots.items()}


@pytest.mark.parametrize("penalty", [10.0, 0.5])
def test_effects_equal_a_direct_solution(spark, tmp_path, penalty):
    rng = random.Random(5)
    # One partner holds a third of all results, and two meet nobody else.
    results = [(0 if rng.random() < 0.3 else rng.randrange(40), rng.randrange(9), rng.random()) for _ in range(3000)]
    results += [(99, 99, 0.9)] * 500
    pairs = spark.createDataFrame(results, "first long, second long, value double").groupBy("first", "second").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))

    def store(table, step):
        table.write.parquet(f"{tmp_path}/{step}")
        return spark.read.parquet(f"{tmp_path}/{step}")

    first, second = two_way_effects(pairs, penalty, store)
    found = {("a", r[0]): r[1] for r in first.collect()} | {("b", r[0]): r[1] for r in second.collect()}
    expected = exact_effects(results, penalty)
    assert found.keys() == expected.keys()
    assert max(abs(found[k] - expected[k]) for k in expected) < 1e-4


def test_strength_of_drivers_and_teams(spark, odd):
    races = {}
    for r in read_table(spark, odd, "race_results").dropDuplicates(["resultId"]).collect():
        races.setdefault(r["raceId"], []).append(r)
    scored = [(r["driverId"], r["constructorId"], sum(o["positionOrder"] > r["positionOrder"] for o in race) / (len(race) - 1))
              for race in races.values() if len(race) > 1 for r in race]
    mean = np.mean([s[2] for s in scored])
    expected = exact_effects([(a, b, s - mean) for a, b, s in scored], strength.EFFECT_PENALTY)
    names = {"driver": "a", "team": "b"}
    counts = Counter(("a", s[0]) for s in scored) + Counter(("b", s[1]) for s in scored)
    rows = strength.driver_team_strength(spark, odd).collect()
    assert len(rows) == len(expected)
    for kind, key, results, value in rows:
        assert results == counts[names[kind], key]
        assert value == pytest.approx(mean + expected[names[kind], key], abs=1e-4)


def test_areas_by_group_equal_those_of_each_group(spark):
    rng = random.Random(6)
    rows = [(g, round(rng.random(), 2), int(rng.random() < 0.4)) for g in (1, 2) for _ in range(300)] + [(3, 0.5, 1)]
    table = spark.createDataFrame(rows, "g int, score double, label int").repartition(4)
    areas = {r["g"]: r["roc_auc"] for r in roc_auc_by(table, "g", "score", "label", ranges=10).collect()}
    assert areas[3] is None
    for g in (1, 2):
        assert areas[g] == pytest.approx(roc_auc(table.where(F.col("g") == g), "score", "label").first()["roc_auc"])


def test_later_results_change_no_earlier_season(spark, sf01, tmp_path):
    rows = {r["year"]: r for r in backtests.finish_season_backtest(spark, sf01).collect()}
    last = max(rows)
    assert len(rows) > 1
    years = read_table(spark, sf01, "races").select("raceId", "year")
    changed = read_table(spark, sf01, "race_results").join(years, "raceId").withColumn(
        "statusId", F.when(F.col("year") == last, F.lit(1)).otherwise(F.col("statusId"))).drop("year")
    for name in ("races", "status_codes", "drivers", "circuits", "constructors", "constructor_results", "pit_stops"):
        read_table(spark, sf01, name).write.parquet(f"{tmp_path}/{name}.parquet")
    changed.write.parquet(f"{tmp_path}/race_results.parquet")
    again = {r["year"]: r for r in backtests.finish_season_backtest(spark, str(tmp_path)).collect()}
    assert again.keys() == rows.keys() and again[last] != rows[last]
    for year in set(rows) - {last}:
        assert list(again[year]) == pytest.approx(list(rows[year]), abs=1e-6)


def test_every_circuit_is_held_out_once(spark, sf01):
    rows = backtests.finish_circuit_holdouts(spark, sf01).collect()
    assert len({r["train_rows"] + r["test_rows"] for r in rows}) == 1
    assert sum(r["test_rows"] for r in rows) == rows[0]["train_rows"] + rows[0]["test_rows"]
    assert all(r["log_loss"] >= 0 and (r["roc_auc"] is None or 0 <= r["roc_auc"] <= 1) for r in rows)


def test_added_variables_keep_all_rows(spark, sf01):
    base, extended = sorted(backtests.finish_model_added_variables(spark, sf01).collect())
    split = backtests.stored_finish_tables(outlook.RacingTables(spark, sf01)).groupBy("split").count().collect()
    assert (base["variables"], extended["variables"]) == ("base", "extended")
    for row in (base, extended):
        assert {"train": row["train_rows"], "test": row["test_rows"]} == {r["split"]: r["count"] for r in split}
        assert 0 <= row["roc_auc"] <= 1 and row["log_loss"] > 0
    assert base["log_loss"] != extended["log_loss"]


def test_outlook_takes_the_field_of_the_latest_race(spark, tmp_path):
    case = write_case(spark, str(tmp_path))
    races = RACING_SCHEMAS["races"]
    # Race 4 was called off: no race with results follows its date, so it counts as scheduled. Race 5 is in another championship.
    extra = spark.createDataFrame([(5, 2012, 1, 77, "New Grand Prix", dt.date(2012, 1, 1), None, "u")], races)
    extra.write.mode("append").parquet(f"{case}/races.parquet")
    spark.createDataFrame([(r, 1) for r in (9, 1, 2, 3, 4)] + [(5, 2)], "raceId long, championshipId long").write.parquet(
        f"{case}/championship_races.parquet")
    rows = outlook.expected_entries(outlook.RacingTables(spark, case)).collect()
    assert {(r["raceId"], r["driverId"], r["acc_finished"], r["age"]) for r in rows} == {(4, 1, 3, 27.0), (4, 2, 2, 24.0)}


def test_outlook_scores_every_expected_entry(spark, sf01):
    rows = outlook.upcoming_race_outlook(spark, sf01).collect()
    expected = outlook.expected_entries(outlook.RacingTables(spark, sf01)).count()
    assert len(rows) == expected > 0
    seen = {r["N_stop"] for r in outlook.pit_features(spark, sf01, recorded_only=True).select("N_stop").distinct().collect()}
    assert all(0 <= r["finish_probability"] <= 1 and 0 <= r["stops_probability"] <= 1 and r["stops"] in seen for r in rows)


def test_overtakes_leave_out_laps_with_stops(spark, tmp_path):
    case = write_case(spark, str(tmp_path))
    # Race 3 has stops of car 1 on laps 1 to 3 and of car 2 on laps 2 and 3; cars 7 to 9 never stop.
    orders = {3: [7, 8, 9, 1, 2], 4: [7, 8, 9, 1, 2], 5: [9, 7, 8, 2, 1], 6: [9, 8, 7, 2, 1]}
    rows = [(3, car, lap, place + 1, "1:20.000", 80000) for lap, order in orders.items() for place, car in enumerate(order)]
    rows += [(3, 9, 8, 1, "1:20.000", 80000)] + rows[:3] + [(1, 1, 1, 1, "1:20.000", 80000)]
    spark.createDataFrame(rows, RACING_SCHEMAS["lap_times"]).write.mode("overwrite").parquet(f"{case}/lap_times.parquet")
    found = {r["driverId"]: (r["overtakes"], r["overtaken"]) for r in laps.on_track_overtakes(spark, case).collect()}
    assert found == {9: (2, 0), 7: (0, 2), 8: (1, 1), 2: (1, 0), 1: (0, 1)}


ODD_VALUES = [None, "", "NA", "null", '""', 'a"b', "a,b", "a\nb", "a\r\nb", "\r", " lead", "trail ", "  ", "\\", '\\"', "\\N", "#x", "é漢字🙂", "\t", '","']


def test_csv_values_return_unchanged(spark, tmp_path):
    rows = [(k, a, b) for k, (a, b) in enumerate(zip(ODD_VALUES, reversed(ODD_VALUES)))] + [(-1, None, None)] * 2
    table = spark.createDataFrame(rows, "k long, a string, b string")
    write_csv(table, f"{tmp_path}/odd.csv")
    found = read_csv(spark, f"{tmp_path}/odd.csv")
    assert Counter((int(r["k"]), r["a"], r["b"]) for r in found.collect()) == Counter(rows)
    with pytest.raises(ValueError):
        write_csv(table.select("a"), f"{tmp_path}/single.csv")


def test_csv_archive_keeps_every_row_and_refuses_bad_values(spark, odd, tmp_path):
    for name in RACING_SCHEMAS:
        table = read_table(spark, odd, name)
        # The order of the columns does not matter.
        write_csv(table.select(*reversed(table.columns)), f"{tmp_path}/{name}.csv")
    profile = {(r["table"], r["column"]): list(r[2:]) for r in archive.import_csv_archive(spark, str(tmp_path)).collect()}
    assert len(profile) == sum(len(s.fields) for s in RACING_SCHEMAS.values())
    for name in RACING_SCHEMAS:
        table, back = read_table(spark, odd, name), read_table(spark, str(tmp_path), name, "csv")
        assert back.schema == table.schema
        assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()
        counts = table.agg(F.count(F.lit(1)), *[f(c) for c in table.columns for f in (F.count, F.count_distinct)]).first()
        for k, column in enumerate(table.columns):
            assert profile[name, column] == [counts[0], counts[1 + 2 * k], counts[2 + 2 * k]]
    write_csv(spark.createDataFrame([("one", "Finished")], "statusId string, status string"), f"{tmp_path}/bad/status_codes.csv")
    with pytest.raises(Exception, match="cannot be read as bigint"):
        read_table(spark, f"{tmp_path}/bad", "status_codes", "csv").collect()
    write_csv(spark.createDataFrame([("1", "Finished")], "statusId string, other string"), f"{tmp_path}/short/status_codes.csv")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{tmp_path}/short", "status_codes", "csv")


def test_networks_trained_side_by_side_equal_those_trained_alone(spark):
    inputs, labels, _ = labelled_points(600)
    rows = spark.createDataFrame([(x.tolist(), int(y)) for x, y in zip(inputs, labels)], "features array<double>, target long")
    # Class 7 is unknown in training: its row counts as missed.
    held_out = rows.limit(9).unionByName(spark.createDataFrame([([0.0, 40.0, 0.0, 0.0], 7)], rows.schema))
    wanted = [((8,), 3), ((6, 6), 2)]
    together = models.train_side_by_side(rows, wanted, validation=held_out, iterations_per_step=3)
    for run, (hidden, steps) in zip(together, wanted):
        assert [point[0] for point in run.curve] == list(range(1, steps + 1)) and run.model.moves == 3 * steps
        alone = models.train_network(rows, hidden, steps, validation=held_out, iterations_per_step=3)
        np.testing.assert_allclose(run.model.weights, alone.model.weights, atol=1e-3)
        scored = models.network_scores(run, held_out).collect()
        assert run.curve[-1][2] == pytest.approx(sum(r["predicted_value"] == r["target"] for r in scored) / 10)
        assert [r["target"] for r in scored if r["true_probability"] is None] == [7]


def test_training_rows_are_dealt_to_all_cores(spark):
    rows = models.evenly_dealt(spark.range(8000).coalesce(1))
    shares = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    rows.unpersist()
    assert sum(shares) == 8000 and len(shares) == spark.sparkContext.defaultParallelism and max(shares) < 1100
