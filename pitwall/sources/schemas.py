"""Declared schemas of the nine racing tables.

Columns are matched by name when a table is read, so files may carry extra
columns or another column order. Text measures that mix numbers with the
token ``NA`` stay strings until a cleaning step turns them into doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Table name -> declared columns, in declared order.
RACING_SCHEMAS: dict[str, T.StructType] = {
    "races": _schema(
        "raceId bigint, year int, round int, circuitId bigint, name string, date date, "
        "time string, url string"
    ),
    "race_results": _schema(
        "resultId bigint, raceId bigint, driverId bigint, constructorId bigint, number string, "
        "grid int, position string, positionText string, positionOrder int, points double, "
        "laps int, time string, milliseconds string, fastestLap string, rank string, "
        "fastestLapTime string, fastestLapSpeed string, statusId bigint"
    ),
    "status_codes": _schema("statusId bigint, status string"),
    "drivers": _schema(
        "driverId bigint, driverRef string, number string, code string, forename string, "
        "surname string, dob string, nationality string, url string"
    ),
    "pit_stops": _schema(
        "raceId bigint, driverId bigint, stop int, lap int, time string, duration string, "
        "milliseconds bigint"
    ),
    "lap_times": _schema(
        "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds bigint"
    ),
    "circuits": _schema(
        "circuitId bigint, circuitRef string, name string, location string, country string, "
        "lat double, lng double, alt string, url string"
    ),
    "constructors": _schema(
        "constructorId bigint, constructorRef string, name string, nationality string, url string"
    ),
    "constructor_results": _schema(
        "constructorResultsId bigint, raceId bigint, constructorId bigint, points double, "
        "status string"
    ),
}

RACING_TABLES: tuple[str, ...] = tuple(RACING_SCHEMAS)

# Names the championship of each race. Only championship tables need it, so an
# archive of a single series may lack it.
CHAMPIONSHIP_RACES = _schema("raceId bigint, championshipId bigint")

# Tables whose size does not grow with the archive: outcome codes, tracks and
# teams. Their row bound makes them safe to broadcast into joins.
FIXED_SIZE_TABLES: dict[str, int] = {
    "status_codes": 10_000,
    "circuits": 100_000,
    "constructors": 100_000,
}
