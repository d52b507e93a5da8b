"""Lap jobs stay within bounds as the lap table grows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.plans import laps
from pitwall.sources.schemas import RACING_SCHEMAS
from pitwall.sources.tables import RacingTables


@pytest.fixture
def one_shuffle_partition(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture
def large_archive(spark, tmp_path):
    # Made-up laps: 50 of each of 20 cars in 1000 races, with random times.
    number = F.col("id")
    made = {"raceId": number % 1000, "driverId": F.floor(number / 1000) % 20, "lap": F.floor(number / 20_000) + 1,
            "position": F.lit(1), "time": F.lit("1:30.000"), "milliseconds": F.floor(F.rand(1) * 1e9)}
    spark.range(1_000_000).select(*[made[f.name].cast(f.dataType).alias(f.name) for f in RACING_SCHEMAS["lap_times"]]).write.parquet(
        f"{tmp_path}/lap_times.parquet")
    # One made-up stop in each race.
    stop = {"raceId": number, "driverId": F.lit(0), "stop": F.lit(1), "lap": F.lit(10), "time": F.lit("14:00:00"),
            "duration": F.lit("20.0"), "milliseconds": F.lit(20_000)}
    spark.range(1000).select(*[stop[f.name].cast(f.dataType).alias(f.name) for f in RACING_SCHEMAS["pit_stops"]]).write.parquet(
        f"{tmp_path}/pit_stops.parquet")
    return RacingTables(spark, str(tmp_path))


def test_a_larger_lap_table_goes_to_more_tasks(large_archive, one_shuffle_partition):
    rows = laps.distinct_laps(large_archive).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in rows) == 1_000_000
    assert len(rows) > 1 and max(r["count"] for r in rows) < 700_000


def test_overtakes_are_counted_where_the_laps_are(large_archive, one_shuffle_partition):
    """Joining the stops does not bring the laps of a large table together in few tasks."""
    rows = laps.on_track_overtakes(large_archive).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in rows) == 20_000
    assert len(rows) > 1 and max(r["count"] for r in rows) < 14_000
