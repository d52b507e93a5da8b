"""The lap stream remembers cars, not single laps."""

from __future__ import annotations

from pitwall.sources.schemas import RACING_SCHEMAS
from pitwall.streaming.jobs import stream_lap_progress


def test_state_has_one_row_per_car_and_repeats_count_once(spark, tmp_path):
    # Made-up laps: two cars, 30 laps each, every tenth without a time.
    def lap(driver: int, number: int) -> tuple:
        made = {"raceId": 1, "driverId": driver, "lap": number, "position": driver, "time": "1:30.000",
                "milliseconds": None if number % 10 == 0 else 1000 * number}
        return tuple(made[f.name] for f in RACING_SCHEMAS["lap_times"])

    def follow(rows: list[tuple], name: str) -> list[tuple]:
        spark.createDataFrame(rows, RACING_SCHEMAS["lap_times"]).coalesce(1).write.parquet(f"{tmp_path}/source/{name}")
        return sorted(map(tuple, stream_lap_progress(spark, f"{tmp_path}/source", f"{tmp_path}/sink", f"{tmp_path}/checkpoint").collect()))

    first = follow([lap(d, n) for d in (1, 2) for n in range(1, 21)], "a")
    assert first == [(1, d, 20, 20, 180_000, 18) for d in (1, 2)]
    # After a restart, car 1 drives on, and some of its laps arrive again.
    again = follow([lap(1, n) for n in range(11, 31)], "b")
    assert again == [(1, 1, 30, 30, 405_000, 27), (1, 2, 20, 20, 180_000, 18)]
    operators = spark.read.format("state-metadata").load(f"{tmp_path}/checkpoint").select("operatorName").distinct().collect()
    assert len(operators) == 1
    assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() == 2
