"""A hand-made racing archive with known answers. All rows are made up for
the tests: race 9 is the earliest despite its id, its season lacks the
target race, race 4 has no results, driver 3 has an ISO birth date and no
nationality, driver 4 never raced, result 6 has an unknown status."""

from __future__ import annotations

import datetime as dt

from pitwall.sources.schemas import RACING_SCHEMAS

TARGET_NAME = "Desert Grand Prix"

RACES = [
    (9, 2008, 1, 1, "Harbour Grand Prix", dt.date(2008, 3, 16)),
    (1, 2009, 1, 1, "Harbour Grand Prix", dt.date(2009, 3, 29)),
    (2, 2009, 2, 24, "Desert Grand Prix", dt.date(2009, 11, 1)),
    (3, 2010, 1, 24, "Desert Grand Prix", dt.date(2010, 3, 14)),
    (4, 2011, 1, 24, "Desert Grand Prix", dt.date(2011, 11, 13)),
]
STATUS = [(1, "Finished"), (5, "Engine"), (11, "+1 Lap")]
DRIVERS = [(1, "7/1/1985", "British"), (2, "01/07/1987", "German"), (3, "1980-01-19", None), (4, "5/5/1990", "French")]
RESULTS = [
    (1, 9, 1, 1, "5600000"),
    (2, 1, 1, 5, "NA"),
    (3, 1, 2, 1, "5610000"),
    (4, 2, 1, 1, "5620000"),
    (5, 2, 2, 11, "NA"),
    (6, 2, 3, 99, None),
    (7, 3, 1, 1, "5630000"),
    (8, 3, 2, 1, "5640000"),
]
PIT_STOPS = [(2, 1, 1), (2, 1, 2), (3, 1, 1), (3, 1, 2), (3, 1, 3), (3, 2, 2), (3, 2, 3)]

# raceId, driverId, label, age, na_milliseconds, acc legacy, acc, N_stop legacy, N_stop
EXPECTED = [
    (9, 1, 1, 23.0, 5600000.0, 3, 0, 0, 0),
    (1, 1, 0, 24.0, -1.0, 0, 1, 0, 0),
    (1, 2, 1, 22.0, 5610000.0, 1, 0, 0, 0),
    (2, 1, 1, 25.0, 5620000.0, 1, 1, 3, 2),
    (2, 2, 0, 22.0, -1.0, 1, 1, 0, 0),
    (2, 3, 0, None, None, 0, 0, 0, 0),
    (3, 1, 1, 25.0, 5630000.0, 2, 2, 6, 3),
    (3, 2, 1, 23.0, 5640000.0, 2, 1, 5, 2),
]


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def write_case(spark, folder: str) -> str:
    tables = {
        "races": [_row(RACING_SCHEMAS["races"], raceId=r, year=y, round=n, circuitId=c, name=nm, date=d, url="u")
                  for r, y, n, c, nm, d in RACES],
        "status_codes": [_row(RACING_SCHEMAS["status_codes"], statusId=s, status=t) for s, t in STATUS],
        "drivers": [_row(RACING_SCHEMAS["drivers"], driverId=i, dob=b, nationality=n, driverRef="r",
                         forename="f", surname="s", url="u") for i, b, n in DRIVERS],
        "race_results": [_row(RACING_SCHEMAS["race_results"], resultId=i, raceId=r, driverId=d, statusId=s,
                              milliseconds=m, constructorId=1, laps=50, points=0.0, positionOrder=1)
                         for i, r, d, s, m in RESULTS],
        "pit_stops": [_row(RACING_SCHEMAS["pit_stops"], raceId=r, driverId=d, stop=s, lap=s, time="t",
                           duration="20.0", milliseconds=20000) for r, d, s in PIT_STOPS],
        "lap_times": [],
        "circuits": [],
        "constructors": [],
        "constructor_results": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RACING_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
