"""Model fitting, stored outputs, streams and the incremental merge."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of
from pitwall.operators.models import train_network
from pitwall.plans import entries
from pitwall.plans.incremental import merge_result_batches
from pitwall.sources.store import TableStore
from pitwall.sources.tables import RacingTables, SchemaMismatch, read_table
from pitwall.streaming import jobs as streams


def test_network_learns_a_separable_case(spark):
    rows = [(i, [((i % 7) - 3) / 2.0, ((i % 5) - 2) / 2.0], i % 7) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, features array<double>, target long")
    run = train_network(df, (64, 64), steps=3, iterations_per_step=10, validation=df)
    losses = [c[3] for c in run.curve]
    assert losses[0] > losses[-1]
    assert run.curve[-1][1] > 0.9


def test_store_resumes_and_rebuilds_downstream(spark):
    store = TableStore.under_checkpoint_dir(spark, "store-test", uuid.uuid4().hex)
    calls = []

    def build(n):
        def run():
            calls.append(n)
            return spark.range(n)
        return run

    assert store.table("a", build(3)).count() == 3
    again = TableStore(spark, store.root)
    assert again.table("a", build(5)).count() == 3 and calls == [3]
    fresh = TableStore(spark, store.root)
    fresh.rebuilt = True
    assert fresh.table("a", build(5)).count() == 5


def test_missing_declared_column_fails(spark, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame([(1, "Finished")], "statusId long, other string").write.parquet(f"{path}/status_codes.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "status_codes")


def test_mistyped_value_fails(spark, tmp_path):
    path = str(tmp_path)
    spark.createDataFrame([("x", "Finished")], "statusId string, status string").write.parquet(f"{path}/status_codes.parquet")
    with pytest.raises(Exception):
        read_table(spark, path, "status_codes").collect()


def _arrivals(df, folder, batches, key):
    from pyspark.sql import Window

    copy = F.row_number().over(Window.partitionBy(*key).orderBy(F.monotonically_increasing_id())) - 1
    staged = df.withColumn("batch", F.pmod(F.xxhash64("raceId") + copy, F.lit(batches)))
    for b in range(batches):
        staged.where(F.col("batch") == b).drop("batch").coalesce(1).write.parquet(f"{folder}/batch={b:03d}")


def test_pit_stream_survives_restart_without_double_counting(spark, odd):
    run = tempfile.mkdtemp(prefix="pitwall-stream-")
    stops = read_table(spark, odd, "pit_stops")
    _arrivals(stops.where(F.col("raceId") % 2 == 0), f"{run}/source", 3, ["raceId", "driverId", "stop"])
    streams.stream_pit_totals(spark, f"{run}/source", f"{run}/sink", f"{run}/ck")
    # More files arrive, including copies of rows already counted.
    _arrivals(stops.where(F.col("raceId") % 2 == 1).unionByName(stops.limit(50)), f"{run}/source2", 2,
              ["raceId", "driverId", "stop"])
    for name in os.listdir(f"{run}/source2"):
        os.rename(f"{run}/source2/{name}", f"{run}/source/late-{name}")
    final = streams.stream_pit_totals(spark, f"{run}/source", f"{run}/sink", f"{run}/ck")
    con = duck(odd)
    expected = con.execute(
        "SELECT raceId, driverId, count(*), CAST(sum(milliseconds) AS BIGINT) FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY ALL"
    ).fetchall()
    assert sorted(tuple(r) for r in final.collect()) == sorted(expected)


def test_incremental_merge_resumes_and_ignores_replays(spark, odd):
    tables = RacingTables(spark, odd)
    results = tables.race_results
    parts = [(i, results.where(F.pmod(F.col("raceId"), F.lit(3)) == i)) for i in range(3)]
    root = tempfile.mkdtemp(prefix="pitwall-merge-")
    # Stop after the first two batches, then resume with all of them plus a replay.
    merge_result_batches(spark, root, tables.races, tables.status_codes, parts[:2])
    final = merge_result_batches(spark, root, tables.races, tables.status_codes, parts + [(3, parts[0][1])])
    assert rows_of(final) == rows_of(entries.running_finishes(spark, odd))


def test_narrow_batch_rewrites_only_touched_buckets(spark, odd):
    from pitwall.plans.incremental import EntryState
    from pitwall.sources.store import list_children

    tables = RacingTables(spark, odd)
    results = tables.race_results
    one_race = results.agg(F.min("raceId")).first()[0]
    root = tempfile.mkdtemp(prefix="pitwall-merge-")
    state = EntryState(spark, root, tables.races, tables.status_codes)
    state.apply(0, results.where(F.col("raceId") != one_race))
    state.apply(1, results.where(F.col("raceId") == one_race))
    drivers = results.where(F.col("raceId") == one_race).select("driverId").distinct().count()
    version = state._committed_paths()[1]
    written = [n for n in list_children(spark, version) if n.startswith("bucket=")]
    assert 0 < len(written) <= drivers < 64
    assert rows_of(state.current().select("driverId", "raceId", "resultId", "label", "acc_finished")) == rows_of(
        entries.running_finishes(spark, odd)
    )


def test_csv_tables_are_read_by_name_with_declared_types(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up rows; columns in another order plus an extra one, and NA text kept.
    with open(f"{folder}/status_codes.csv", "w") as handle:
        handle.write("status,extra,statusId\nFinished,x,1\n+1 Lap,y,11\n")
    df = read_table(spark, folder, "status_codes", fmt="csv")
    assert df.columns == ["statusId", "status"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Finished"), (11, "+1 Lap")]
    assert dict(df.dtypes) == {"statusId": "bigint", "status": "string"}
    with open(f"{folder}/pit_stops.csv", "w") as handle:
        handle.write("raceId,driverId,stop,lap,time,duration,milliseconds\n1,2,three,4,t,20.0,20000\n")
    with pytest.raises(Exception):
        read_table(spark, folder, "pit_stops", fmt="csv").collect()


def test_new_versions_supersede_without_deleting(spark):
    from pitwall.sources.store import committed_versions

    store = TableStore.under_checkpoint_dir(spark, "store-test", uuid.uuid4().hex)
    store.write(spark.createDataFrame([(1, "a"), (2, "b")], "k int, x string"), "t")
    later = TableStore(spark, store.root)
    later.write(spark.createDataFrame([(2, "c")], "k int, x string"), "t")
    assert len(committed_versions(spark, store.path("t"))) == 2
    assert sorted(tuple(r) for r in later.read("t").collect()) == [(2, "c")]
    merged = sorted(tuple(r) for r in later.read_latest_per_key("t", ["k"]).select("k", "x").collect())
    assert merged == [(1, "a"), (2, "c")]


def test_running_finishes_stream_corrects_later_races(spark, odd):
    run = tempfile.mkdtemp(prefix="pitwall-running-")
    tables = RacingTables(spark, odd)
    results = tables.race_results.withColumn("part", F.pmod(F.xxhash64("raceId"), F.lit(3)))
    args = (spark, f"{run}/source", tables.races, tables.status_codes, f"{run}/sink", f"{run}/ck")
    # Races arrive in scrambled order, in two runs of the stream; the second also repeats rows of the first.
    results.where("part = 0").drop("part").repartition(2).write.parquet(f"{run}/source/0")
    first = streams.stream_running_finishes(*args, files_per_batch=1)
    assert 0 < first.count() < entries.running_finishes(spark, odd).count()
    results.where("part <> 1").drop("part").repartition(3).write.parquet(f"{run}/source/1")
    results.where("part = 1").drop("part").repartition(2).write.parquet(f"{run}/source/2")
    final = streams.stream_running_finishes(*args, files_per_batch=2)
    assert sorted(map(tuple, final.collect())) == sorted(
        map(tuple, entries.running_finishes(spark, odd).select(final.columns).collect()))


def test_results_stream_restart_keeps_each_result_once(spark, odd):
    run = tempfile.mkdtemp(prefix="pitwall-stream-")
    tables = RacingTables(spark, odd)
    results = tables.race_results
    _arrivals(results.where(F.col("raceId") % 2 == 0), f"{run}/source", 2, ["resultId"])
    first = streams.stream_labelled_results(
        spark, f"{run}/source", tables.races, tables.status_codes, f"{run}/sink", f"{run}/ck"
    ).count()
    # The rest arrives after a restart, with copies of results already stored.
    _arrivals(results.where(F.col("raceId") % 2 == 1).unionByName(results.limit(40)), f"{run}/more", 2, ["resultId"])
    for name in os.listdir(f"{run}/more"):
        os.rename(f"{run}/more/{name}", f"{run}/source/late-{name}")
    final = streams.stream_labelled_results(
        spark, f"{run}/source", tables.races, tables.status_codes, f"{run}/sink", f"{run}/ck"
    )
    expected = duck(odd).execute(
        "SELECT DISTINCT r.resultId FROM race_results r JOIN races a ON a.raceId = r.raceId"
    ).fetchall()
    ids = [r["resultId"] for r in final.select("resultId").collect()]
    assert 0 < first < len(ids)
    assert len(ids) == len(set(ids)) == len(expected)
