"""The running total reads stored results in place instead of shuffling and joining them again."""

from __future__ import annotations

import pytest

from pitwall.plans import entries, features
from pitwall.sources.store import store_bucketed


def final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("Initial Plan")[0]


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_results_are_shuffled_by_driver_and_date_once(spark, sf001, no_broadcast, monkeypatch):
    stored = []
    monkeypatch.setattr(entries, "store_bucketed", lambda df, keys, label: stored.append((df, keys)) or store_bucketed(df, keys, label))
    plan = final_plan(entries.running_finishes(spark, sf001))
    # What moves are the totals per driver and day: to their driver, and back to their day.
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 2 and "_block" not in moved[-1], plan
    assert plan.count("SortMergeJoin") == 1 and "races" not in plan, plan

    (rows, keys), = stored
    plan = final_plan(rows.repartition(*keys))
    assert plan.count("REPARTITION_BY_COL") == 2, plan  # by race to drop copies, then by driver and date
    assert sum("Join [raceId" in line for line in plan.splitlines()) == 1, plan


def test_reading_back_leaves_nothing_in_the_catalog(spark, sf001):
    before = {t.name for t in spark.catalog.listTables()}
    assert features.finish_features(spark, sf001).count() > 0
    assert {t.name for t in spark.catalog.listTables()} == before
