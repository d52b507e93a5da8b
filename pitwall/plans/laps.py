"""Lap times and pit stops: cleaning, validation and per-car summaries.

Lap times are the largest table (about 36 laps per result). Every lap job
partitions by race once: a race holds a bounded number of laps however large
the archive grows, and per-car, per-race and fastest-lap results all group
within a race, so the de-duplication shuffle is the only one they need.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import is_lap_time_text, lap_time_ms
from pitwall.plans.base import racing_job
from pitwall.plans.entries import driver_entries, with_entries
from pitwall.plans.features import PIT_STOP_TOTALS_SQL, distinct_stops, stop_totals
from pitwall.sources.tables import RacingTables, dealt

LAP_KEY = ["raceId", "driverId", "lap"]
LONG_STOP_MS = 60000


def distinct_laps(tables: RacingTables) -> DataFrame:
    """Lap rows with exact repeats removed, partitioned by race."""

    def build() -> DataFrame:
        # Rows equal in (raceId, driverId, lap) are copies.
        return dealt(tables.lap_times, "raceId").dropDuplicates(LAP_KEY)

    return tables.memo("distinct_laps", build)


def clean_lap_rows(tables: RacingTables) -> DataFrame:
    """One row per lap; missing milliseconds read from the lap time text."""
    laps = distinct_laps(tables)
    stored = F.col("milliseconds")
    return laps.select(
        *LAP_KEY,
        "position",
        F.coalesce(stored, lap_time_ms("time")).alias("milliseconds"),
        (stored.isNull() & lap_time_ms("time").isNotNull()).alias("filled"),
    )


def clean_laps(tables: RacingTables) -> DataFrame:
    return tables.memo("clean_laps", lambda: clean_lap_rows(tables))


@racing_job
def lap_times_clean(tables: RacingTables) -> DataFrame:
    """De-duplicated laps with filled milliseconds, written to the cleaned
    lap table (replacing earlier output) and read back."""
    return tables.store.write(clean_lap_rows(tables), "lap_times_clean", final=True)


@racing_job
def lap_time_summary(tables: RacingTables) -> DataFrame:
    """Per race and driver: laps, timed laps, best lap and time, mean and total."""
    ms = F.col("milliseconds")
    return clean_laps(tables).groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.count(ms).alias("timed_laps"),
        F.min(F.when(ms.isNotNull(), F.struct(ms, F.col("lap"))))["lap"].alias("best_lap"),
        F.min(ms).alias("best_ms"),
        F.avg(ms).alias("mean_ms"),
        F.sum(ms).alias("total_ms"),
    )


@racing_job
def fastest_laps(tables: RacingTables) -> DataFrame:
    """Every lap that equals its race's fastest time, ties included."""
    laps = clean_laps(tables).where(F.col("milliseconds").isNotNull())
    best = F.min("milliseconds").over(Window.partitionBy("raceId"))
    return (
        laps.withColumn("_best", best)
        .where(F.col("milliseconds") == F.col("_best"))
        .select("raceId", "driverId", "lap", "milliseconds")
    )


@racing_job
def lap_position_changes(tables: RacingTables) -> DataFrame:
    """Places gained from the first to the last recorded lap of each car."""
    laps = clean_laps(tables)
    agg = laps.groupBy("raceId", "driverId").agg(
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.min_by("position", "lap").alias("start_position"),
        F.max_by("position", "lap").alias("final_position"),
    )
    return agg.withColumn(
        "positions_gained", (F.col("start_position") - F.col("final_position")).cast("int")
    )


def lap_checks(tables: RacingTables) -> DataFrame:
    """One row per stored lap key with its row count and failed checks."""
    # One shuffle of the lap table, by car: it serves both the per-lap
    # grouping and the join with each car's result.
    per_lap = dealt(tables.lap_times, "raceId", "driverId").groupBy(*LAP_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("milliseconds").alias("milliseconds"),
        F.first("time").alias("time"),
        F.first("position").alias("position"),
    )
    car_laps = tables.race_results.groupBy("raceId", "driverId").agg(
        F.max("laps").alias("_max_laps"), F.lit(True).alias("_has_result")
    )
    checked = per_lap.join(car_laps, ["raceId", "driverId"], "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("rows") > 1, F.lit("repeat")),
            F.when(F.col("_has_result").isNull(), F.lit("no_result")),
            F.when(F.col("lap") > F.col("_max_laps"), F.lit("beyond_laps")),
            F.when(
                F.col("milliseconds").isNull() & ~is_lap_time_text("time"), F.lit("no_time")
            ),
        )
    )
    return checked.withColumn("reasons", reasons)


@racing_job
def lap_times_validation(tables: RacingTables) -> DataFrame:
    """Failed checks per stored lap key: repeat, no result, beyond the car's
    laps, or no readable time. Writes passing laps, once each, to a clean
    lap table and failing keys with their reasons to a quarantine table."""
    store = tables.store
    # Both outputs come from one evaluation of the checks.
    checks = lap_checks(tables).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write(valid_laps(tables, checks), "lap_times_valid", final=True)
        quarantine = checks.select(
            *LAP_KEY, F.explode("reasons").alias("reason"), F.col("rows").cast("bigint")
        )
        return store.write(quarantine, "lap_times_quarantine", final=True)
    finally:
        checks.unpersist()


def valid_laps(tables: RacingTables, checks: DataFrame | None = None) -> DataFrame:
    """Laps that pass every check but ``repeat``, once each."""
    checks = checks if checks is not None else lap_checks(tables)
    return checks.where(F.size(F.array_remove("reasons", "repeat")) == 0).select(
        *LAP_KEY, "position", "time", "milliseconds"
    )


# ---------------------------------------------------------------------------
# Pit stops
# ---------------------------------------------------------------------------


@racing_job
def pit_stop_durations(tables: RacingTables) -> DataFrame:
    """Per race: cars that stopped, stops, mean and longest stop, stops over a minute."""
    ms = F.col("milliseconds")
    return distinct_stops(tables).groupBy("raceId").agg(
        F.count_distinct("driverId").alias("cars"),
        F.count(F.lit(1)).alias("stops"),
        F.avg(ms).alias("mean_ms"),
        F.max(ms).alias("max_ms"),
        F.count_if(ms >= LONG_STOP_MS).alias("long_stops"),
    )


@racing_job
def pit_stop_gaps(tables: RacingTables) -> DataFrame:
    """Cars whose distinct stop numbers are not exactly 1..n."""
    agg = distinct_stops(tables).groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("recorded"),
        F.max("stop").alias("highest"),
        F.min("stop").alias("first_stop"),
    )
    return agg.where(
        (F.col("first_stop") != 1) | (F.col("highest") != F.col("recorded"))
    ).select(
        "raceId", "driverId", "recorded", "highest",
        (F.col("highest") - F.col("recorded")).cast("bigint").alias("missing"),
        "first_stop",
    )


@racing_job
def circuit_pit_profile(tables: RacingTables) -> DataFrame:
    """Per circuit: races and cars with recorded stops, mean and largest stop count."""
    totals = stop_totals(tables, legacy=False).join(
        tables.races.select("raceId", "circuitId"), "raceId", "inner"
    )
    return totals.groupBy("circuitId").agg(
        F.count_distinct("raceId").alias("races"),
        F.count(F.lit(1)).alias("cars"),
        F.avg("N_stop").alias("mean_stops"),
        F.max("N_stop").alias("max_stops"),
    )


@racing_job
def pit_lap_cost(tables: RacingTables) -> DataFrame:
    """Per race: how much slower a lap with a pit stop is than the same
    cars' other timed laps. Compares, over cars that stopped, the mean time
    of their stop laps with the mean of their remaining laps."""
    laps = clean_laps(tables).where(F.col("milliseconds").isNotNull())
    # The stops of a race, a few per car, travel as one row. The join on raceId
    # then finds the laps partitioned as they are, and so does the grouping.
    car_lap = F.struct("driverId", "lap")
    stops = distinct_stops(tables).groupBy("raceId").agg(
        F.collect_set("driverId").alias("_cars"),
        F.collect_set(F.when(F.col("lap").isNotNull(), car_lap)).alias("_stops"),
    )
    tagged = laps.join(stops, "raceId").where(F.array_contains("_cars", F.col("driverId")))
    is_stop = F.array_contains("_stops", car_lap)
    return (
        tagged.groupBy("raceId")
        .agg(
            F.count_distinct("driverId").alias("cars"),
            F.count_if(is_stop).alias("stop_laps"),
            F.avg(F.when(is_stop, F.col("milliseconds"))).alias("stop_lap_mean_ms"),
            F.avg(F.when(~is_stop, F.col("milliseconds"))).alias("other_lap_mean_ms"),
        )
        .withColumn("cost_ms", F.col("stop_lap_mean_ms") - F.col("other_lap_mean_ms"))
    )



@racing_job
def lap_pace_by_stint(tables: RacingTables) -> DataFrame:
    """Per car and stint (the laps between two pit stops): first and last
    lap, laps, timed laps and mean lap time. A stop made on lap L ends the
    stint that holds lap L; stint numbers start at 1."""
    laps = clean_laps(tables).select("raceId", "driverId", "lap", "milliseconds", F.lit(0).alias("_stop"))
    stops = distinct_stops(tables).select(
        "raceId", "driverId", "lap", F.lit(None).cast("bigint").alias("milliseconds"), F.lit(1).alias("_stop")
    ).distinct()
    # Laps and stops of one car in lap order, a stop after the lap it is made
    # on; the stint of a lap is 1 plus the stops seen before it. One car's
    # laps form the window, a group no larger than a race distance.
    car = Window.partitionBy("raceId", "driverId").orderBy("lap", "_stop").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    events = laps.unionByName(stops).withColumn("stint", (F.sum("_stop").over(car) + 1).cast("int"))
    return (
        events.where(F.col("_stop") == 0)
        .groupBy("raceId", "driverId", "stint")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count(F.lit(1)).alias("laps"),
            F.count("milliseconds").alias("timed_laps"),
            F.avg("milliseconds").alias("mean_ms"),
        )
    )


@racing_job
def race_lap_gaps(tables: RacingTables) -> DataFrame:
    """Race trace: after every lap, each car's race time, its gap to the leader
    and its gap to the car ahead. A car has no race time after a lap that is
    missing or has no time. All windows lie within a race, so the laps are
    shuffled once."""
    timed = F.when(F.col("lap") >= 1, F.col("milliseconds"))
    so_far = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    time = F.col("race_time_ms")
    field = Window.partitionBy("raceId", "lap")
    faster = field.orderBy("race_time_ms").rangeBetween(Window.unboundedPreceding, -1)
    raced = clean_laps(tables).select(
        *LAP_KEY, F.when(F.count(timed).over(so_far) == F.col("lap"), F.sum(timed).over(so_far)).alias("race_time_ms"))
    return raced.select(
        "*", (time - F.min(time).over(field)).alias("gap_to_leader_ms"), (time - F.max(time).over(faster)).alias("gap_ahead_ms"))


@racing_job
def stop_strategy_outcomes(tables: RacingTables) -> DataFrame:
    """Per circuit and number of pit stops: cars, finishes, finish share and mean
    place of the finishers, over races with recorded stops."""
    cars = driver_entries(tables).join(distinct_stops(tables).select("raceId"), "raceId", "left_semi").join(
        stop_totals(tables, legacy=False), ["raceId", "driverId"], "left")
    finished = F.col("label") == 1
    return (
        cars.groupBy("circuitId", F.coalesce("N_stop", F.lit(0)).alias("stops"))
        .agg(
            F.count(F.lit(1)).alias("cars"),
            F.count_if(finished).alias("finishes"),
            F.avg(F.when(finished, F.col("positionOrder"))).alias("mean_place"),
        )
        .select("circuitId", "stops", "cars", "finishes", (F.col("finishes") / F.col("cars")).alias("finish_share"), "mean_place")
    )


@racing_job
def on_track_overtakes(tables: RacingTables) -> DataFrame:
    """Per car and race: cars overtaken and overtaken by, between laps on which neither
    car stopped at its pit, for races with recorded stops.

    Each lap's running order is compared with the one before it. Only the order of one
    lap, no more than the field of a race, is ever held together."""
    stops = distinct_stops(tables).groupBy("raceId").agg(F.collect_set(F.struct("driverId", "lap")).alias("_stops"))
    car = Window.partitionBy("raceId", "driverId").orderBy("lap")
    laps = clean_laps(tables).join(stops, "raceId").withColumn("_stopped", F.array_contains("_stops", F.struct("driverId", "lap")))
    follows = (F.lag("lap").over(car) == F.col("lap") - 1) & ~F.col("_stopped") & ~F.lag("_stopped").over(car)
    moves = laps.withColumn("_move", F.when(follows, F.struct(F.lag("position").over(car).alias("before"), F.col("position").alias("after"))))
    field = F.collect_list("_move").over(Window.partitionBy("raceId", "lap"))
    own = F.col("_move")
    passed = lambda test: F.coalesce(F.sum(F.when(own.isNotNull(), F.size(F.filter("_field", test)))), F.lit(0)).cast("bigint")
    return moves.withColumn("_field", field).groupBy("raceId", "driverId").agg(
        passed(lambda o: (o["before"] < own["before"]) & (o["after"] > own["after"])).alias("overtakes"),
        passed(lambda o: (o["before"] > own["before"]) & (o["after"] < own["after"])).alias("overtaken"))


# A lap counts as slow for a car when it is this much above the car's own
# median lap of the race; a lap of the race is a neutralised (safety car)
# lap when at least this share of the cars on it are slow.
SLOW_LAP_FACTOR = 1.2
SLOW_CAR_SHARE = 0.5


@racing_job
def safety_car_laps(tables: RacingTables) -> DataFrame:
    """Per race and lap: timed cars, cars more than 20% above their own
    median lap of the race, that share, and whether most of the field was
    slow together, which marks a safety-car or red-flag lap."""
    laps = clean_laps(tables).where(F.col("milliseconds").isNotNull())
    # A car's laps in one race: a group no larger than a race distance. Window and
    # grouping both lie within a race, so the laps are shuffled once.
    median = F.median("milliseconds").over(Window.partitionBy("raceId", "driverId"))
    slow = F.col("milliseconds") > F.col("_median") * F.lit(SLOW_LAP_FACTOR)
    per_lap = (
        laps.withColumn("_median", median)
        .groupBy("raceId", "lap")
        .agg(F.count(F.lit(1)).alias("cars"), F.count_if(slow).alias("slow_cars"))
    )
    share = F.col("slow_cars").cast("double") / F.col("cars").cast("double")
    return per_lap.select(
        "raceId", "lap", "cars", "slow_cars", share.alias("slow_share"),
        (share >= F.lit(SLOW_CAR_SHARE)).alias("neutralised"),
    )



# ---------------------------------------------------------------------------
# SQL statements of the same results, used to test the jobs.
# ---------------------------------------------------------------------------

_LAP_MS_SQL = """
CASE WHEN regexp_full_match(time, '([0-9]+):([0-9]{2})\\.([0-9]{3})')
     THEN (CAST(regexp_extract(time, '^([0-9]+):', 1) AS BIGINT) * 60
           + CAST(regexp_extract(time, ':([0-9]{2})\\.', 1) AS BIGINT)) * 1000
           + CAST(regexp_extract(time, '\\.([0-9]{3})$', 1) AS BIGINT)
     WHEN regexp_full_match(time, '([0-9]+):([0-9]{2}):([0-9]{2})\\.([0-9]{3})')
     THEN ((CAST(regexp_extract(time, '^([0-9]+):', 1) AS BIGINT) * 60
           + CAST(regexp_extract(time, '^[0-9]+:([0-9]{2}):', 1) AS BIGINT)) * 60
           + CAST(regexp_extract(time, ':([0-9]{2})\\.', 1) AS BIGINT)) * 1000
           + CAST(regexp_extract(time, '\\.([0-9]{3})$', 1) AS BIGINT)
END"""

CLEAN_LAPS_CTE = f"""
clean_laps AS (
    SELECT raceId, driverId, lap, position,
           CAST(coalesce(milliseconds, {_LAP_MS_SQL}) AS BIGINT) AS milliseconds,
           milliseconds IS NULL AND ({_LAP_MS_SQL}) IS NOT NULL AS filled
    FROM (SELECT DISTINCT * FROM lap_times)
)"""

LAP_TIMES_CLEAN_SQL = f"WITH {CLEAN_LAPS_CTE.strip()}\nSELECT * FROM clean_laps"

LAP_TIME_SUMMARY_SQL = f"""WITH {CLEAN_LAPS_CTE.strip()}
SELECT raceId, driverId, count(*) AS laps, count(milliseconds) AS timed_laps,
       arg_min(lap, (milliseconds, lap)) FILTER (WHERE milliseconds IS NOT NULL) AS best_lap,
       min(milliseconds) AS best_ms, avg(milliseconds) AS mean_ms,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM clean_laps GROUP BY raceId, driverId
"""

FASTEST_LAPS_SQL = f"""WITH {CLEAN_LAPS_CTE.strip()}
SELECT raceId, driverId, lap, milliseconds FROM clean_laps c
WHERE milliseconds = (SELECT min(milliseconds) FROM clean_laps b WHERE b.raceId = c.raceId)
"""

LAP_POSITION_CHANGES_SQL = f"""WITH {CLEAN_LAPS_CTE.strip()}
SELECT raceId, driverId, min(lap) AS first_lap, max(lap) AS last_lap,
       arg_min(position, lap) AS start_position, arg_max(position, lap) AS final_position,
       CAST(arg_min(position, lap) - arg_max(position, lap) AS INTEGER) AS positions_gained
FROM clean_laps GROUP BY raceId, driverId
"""

LAP_TIMES_VALIDATION_SQL = f"""
WITH per AS (
    SELECT raceId, driverId, lap, count(*) AS n, any_value(milliseconds) AS ms, any_value(time) AS time
    FROM lap_times GROUP BY raceId, driverId, lap
),
cars AS (SELECT raceId, driverId, max(laps) AS max_laps FROM race_results GROUP BY raceId, driverId),
checked AS (
    SELECT p.*, c.max_laps, c.raceId IS NOT NULL AS has_result
    FROM per p LEFT JOIN cars c ON c.raceId = p.raceId AND c.driverId = p.driverId
)
SELECT raceId, driverId, lap, 'repeat' AS reason, n AS rows FROM checked WHERE n > 1
UNION ALL SELECT raceId, driverId, lap, 'no_result', n FROM checked WHERE NOT has_result
UNION ALL SELECT raceId, driverId, lap, 'beyond_laps', n FROM checked WHERE lap > max_laps
UNION ALL SELECT raceId, driverId, lap, 'no_time', n FROM checked
    WHERE ms IS NULL AND NOT coalesce(regexp_full_match(time, '([0-9]+):([0-9]{{2}})\\.([0-9]{{3}})')
                                    OR regexp_full_match(time, '([0-9]+):([0-9]{{2}}):([0-9]{{2}})\\.([0-9]{{3}})'), false)
"""

PIT_STOP_DURATIONS_SQL = """
SELECT raceId, count(DISTINCT driverId) AS cars, count(*) AS stops, avg(milliseconds) AS mean_ms,
       max(milliseconds) AS max_ms, count(*) FILTER (WHERE milliseconds >= 60000) AS long_stops
FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId
"""

PIT_STOP_GAPS_SQL = """
SELECT raceId, driverId, count(DISTINCT stop) AS recorded, max(stop) AS highest,
       CAST(max(stop) - count(DISTINCT stop) AS BIGINT) AS missing, min(stop) AS first_stop
FROM pit_stops GROUP BY raceId, driverId
HAVING min(stop) <> 1 OR max(stop) <> count(DISTINCT stop)
"""

CIRCUIT_PIT_PROFILE_SQL = """
WITH t AS (SELECT raceId, driverId, count(DISTINCT stop) AS n FROM pit_stops GROUP BY raceId, driverId)
SELECT r.circuitId, count(DISTINCT t.raceId) AS races, count(*) AS cars, avg(t.n) AS mean_stops,
       CAST(max(t.n) AS BIGINT) AS max_stops
FROM t JOIN races r ON r.raceId = t.raceId GROUP BY r.circuitId
"""


PIT_LAP_COST_SQL = f"""WITH {CLEAN_LAPS_CTE.strip()},
stop_laps AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
cars AS (SELECT DISTINCT raceId, driverId FROM pit_stops),
tagged AS (
    SELECT c.raceId, c.driverId, c.milliseconds, s.lap IS NOT NULL AS is_stop
    FROM clean_laps c
    JOIN cars k ON k.raceId = c.raceId AND k.driverId = c.driverId
    LEFT JOIN stop_laps s ON s.raceId = c.raceId AND s.driverId = c.driverId AND s.lap = c.lap
    WHERE c.milliseconds IS NOT NULL
)
SELECT raceId, count(DISTINCT driverId) AS cars, count(*) FILTER (WHERE is_stop) AS stop_laps,
       avg(milliseconds) FILTER (WHERE is_stop) AS stop_lap_mean_ms,
       avg(milliseconds) FILTER (WHERE NOT is_stop) AS other_lap_mean_ms,
       avg(milliseconds) FILTER (WHERE is_stop) - avg(milliseconds) FILTER (WHERE NOT is_stop) AS cost_ms
FROM tagged GROUP BY raceId
"""


LAP_PACE_BY_STINT_SQL = f"""WITH {CLEAN_LAPS_CTE.strip()},
stop_laps AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
staged AS (
    SELECT c.*, CAST(1 + (SELECT count(*) FROM stop_laps s
                          WHERE s.raceId = c.raceId AND s.driverId = c.driverId AND s.lap < c.lap) AS INTEGER) AS stint
    FROM clean_laps c
)
SELECT raceId, driverId, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       count(milliseconds) AS timed_laps, avg(milliseconds) AS mean_ms
FROM staged GROUP BY raceId, driverId, stint
"""


SAFETY_CAR_LAPS_SQL = f"""WITH {CLEAN_LAPS_CTE.strip()},
timed AS (SELECT * FROM clean_laps WHERE milliseconds IS NOT NULL),
medians AS (SELECT raceId, driverId, median(milliseconds) AS med FROM timed GROUP BY raceId, driverId)
SELECT t.raceId, t.lap, count(*) AS cars, count(*) FILTER (WHERE t.milliseconds > m.med * 1.2) AS slow_cars,
       CAST(count(*) FILTER (WHERE t.milliseconds > m.med * 1.2) AS DOUBLE) / count(*) AS slow_share,
       CAST(count(*) FILTER (WHERE t.milliseconds > m.med * 1.2) AS DOUBLE) / count(*) >= 0.5 AS neutralised
FROM timed t JOIN medians m ON m.raceId = t.raceId AND m.driverId = t.driverId
GROUP BY t.raceId, t.lap
"""

RACE_LAP_GAPS_SQL = f"""WITH {CLEAN_LAPS_CTE.strip()},
traced AS (
    SELECT a.raceId, a.driverId, a.lap,
           CASE WHEN count(b.milliseconds) = a.lap THEN CAST(sum(b.milliseconds) AS BIGINT) END AS race_time_ms
    FROM clean_laps a LEFT JOIN clean_laps b
      ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap BETWEEN 1 AND a.lap
    GROUP BY a.raceId, a.driverId, a.lap
)
SELECT a.raceId, a.driverId, a.lap, a.race_time_ms, a.race_time_ms - min(b.race_time_ms) AS gap_to_leader_ms,
       a.race_time_ms - max(b.race_time_ms) FILTER (WHERE b.race_time_ms < a.race_time_ms) AS gap_ahead_ms
FROM traced a JOIN traced b ON b.raceId = a.raceId AND b.lap = a.lap
GROUP BY a.raceId, a.driverId, a.lap, a.race_time_ms
"""

STOP_STRATEGY_OUTCOMES_SQL = with_entries(
    """
SELECT e.circuitId, coalesce(s.N_stop, 0) AS stops, count(*) AS cars, count(*) FILTER (WHERE e.label = 1) AS finishes,
       count(*) FILTER (WHERE e.label = 1) / count(*) AS finish_share,
       avg(r.positionOrder) FILTER (WHERE e.label = 1) AS mean_place
FROM driver_entries e JOIN (SELECT DISTINCT resultId, positionOrder FROM race_results) r ON r.resultId = e.resultId
LEFT JOIN totals s ON s.raceId = e.raceId AND s.driverId = e.driverId
WHERE e.raceId IN (SELECT raceId FROM pit_stops)
GROUP BY 1, 2
""",
    f"totals AS ({PIT_STOP_TOTALS_SQL})",
)

ON_TRACK_OVERTAKES_SQL = """
WITH stops AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
laps AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times WHERE raceId IN (SELECT raceId FROM stops)),
moves AS (
    SELECT b.raceId, b.driverId, b.lap, a.position AS before, b.position AS after
    FROM laps a JOIN laps b ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap = a.lap + 1
    WHERE NOT EXISTS (SELECT 1 FROM stops s WHERE s.raceId = b.raceId AND s.driverId = b.driverId AND s.lap IN (a.lap, b.lap))
),
passes AS (
    SELECT x.raceId, x.driverId AS winner, y.driverId AS loser
    FROM moves x JOIN moves y ON y.raceId = x.raceId AND y.lap = x.lap AND x.before > y.before AND x.after < y.after
)
SELECT c.raceId, c.driverId,
       (SELECT count(*) FROM passes p WHERE p.raceId = c.raceId AND p.winner = c.driverId) AS overtakes,
       (SELECT count(*) FROM passes p WHERE p.raceId = c.raceId AND p.loser = c.driverId) AS overtaken
FROM (SELECT DISTINCT raceId, driverId FROM laps) c
"""
