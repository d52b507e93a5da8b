"""Reports over the archive: reliability, points, field sizes and data audits.

All reports are grouped aggregates. Spark combines each group map-side
before the shuffle, so a driver, circuit or team that owns a large share of
the rows costs no more than any other group. Shares of a grand total use a
scalar subquery rather than a join with a one-row table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import DIGITS_PATTERN, age_in_years
from pitwall.plans.base import racing_job
from pitwall.plans.entries import (
    FINISHED_STATUS,
    distinct_results,
    driver_details,
    driver_entries,
    labelled_entries,
    with_entries,
)
from pitwall.sources.schemas import CHAMPIONSHIP_RACES
from pitwall.sources.tables import RacingTables, read_table

UNKNOWN_NATIONALITY = "unknown"
PENALTY_STATUS = "D"


def _share(part: str, whole: str) -> F.Column:
    return F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))


def _finished(status_col: str = "status") -> F.Column:
    return F.coalesce(F.col(status_col) == F.lit(FINISHED_STATUS), F.lit(False))


def results_with_status(tables: RacingTables) -> DataFrame:
    """Distinct stored results (known race or not) with their status text."""

    def build() -> DataFrame:
        status = tables.status_codes.select("statusId", "status")
        return distinct_results(tables).join(status, "statusId", "left")

    return tables.memo("results_with_status", build)


@racing_job
def driver_season_summary(tables: RacingTables) -> DataFrame:
    """Per driver and season: races started, results, finishes and finish share."""
    return (
        driver_entries(tables)
        .groupBy("driverId", "year")
        .agg(
            F.count_distinct("raceId").alias("races"),
            F.count(F.lit(1)).alias("results"),
            F.sum("label").cast("bigint").alias("finishes"),
        )
        .withColumn("finish_share", _share("finishes", "results"))
    )


@racing_job
def circuit_finish_rates(tables: RacingTables) -> DataFrame:
    """Per circuit with results: races, results, finishes and finish share."""
    rates = (
        driver_entries(tables)
        .groupBy("circuitId")
        .agg(
            F.count_distinct("raceId").alias("races"),
            F.count(F.lit(1)).alias("results"),
            F.sum("label").cast("bigint").alias("finishes"),
        )
        .withColumn("finish_share", _share("finishes", "results"))
    )
    circuits = tables.circuits.select("circuitId", F.col("name").alias("circuit_name"))
    return rates.join(circuits, "circuitId", "left").select(
        "circuitId", "circuit_name", "races", "results", "finishes", "finish_share"
    )


@racing_job
def nationality_finish_rates(tables: RacingTables) -> DataFrame:
    """Per nationality as stored (missing as ``unknown``): drivers, results, finishes, share."""
    # One row per driver before the join, so a driver with a large share of
    # all results adds one row to the join, not all of them.
    per_driver = driver_entries(tables).groupBy("driverId").agg(
        F.count(F.lit(1)).alias("_results"), F.sum("label").alias("_finishes")
    )
    rows = per_driver.join(tables.drivers.select("driverId", "nationality"), "driverId", "left")
    return (
        rows.withColumn("nationality", F.coalesce("nationality", F.lit(UNKNOWN_NATIONALITY)))
        .groupBy("nationality")
        .agg(
            F.count(F.lit(1)).alias("drivers"),
            F.sum("_results").cast("bigint").alias("results"),
            F.sum("_finishes").cast("bigint").alias("finishes"),
        )
        .withColumn("finish_share", _share("finishes", "results"))
    )


@racing_job
def status_breakdown(tables: RacingTables) -> DataFrame:
    """Results and share of all distinct results per outcome code."""
    results = results_with_status(tables)
    total = distinct_results(tables).agg(F.count(F.lit(1))).scalar()
    return (
        results.groupBy("statusId", "status")
        .agg(F.count(F.lit(1)).alias("results"))
        .select(
            "statusId",
            "status",
            "results",
            F.try_divide(F.col("results").cast("double"), total.cast("double")).alias("share"),
            _finished().alias("finished"),
        )
    )


@racing_job
def grid_finish_rates(tables: RacingTables) -> DataFrame:
    """Finish share by starting grid position."""
    return (
        results_with_status(tables)
        .groupBy("grid")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.count_if(_finished()).alias("finishes"),
        )
        .withColumn("finish_share", _share("finishes", "results"))
    )


@racing_job
def constructor_finish_rates(tables: RacingTables) -> DataFrame:
    """Per team: results, finishes, finish share and distinct drivers."""
    rates = (
        results_with_status(tables)
        .groupBy("constructorId")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.count_if(_finished()).alias("finishes"),
            F.count_distinct("driverId").alias("drivers"),
        )
        .withColumn("finish_share", _share("finishes", "results"))
    )
    teams = tables.constructors.select("constructorId", "name")
    return rates.join(teams, "constructorId", "left").select(
        "constructorId", "name", "results", "finishes", "finish_share", "drivers"
    )


@racing_job
def driver_season_points(tables: RacingTables) -> DataFrame:
    """Per driver and season: points, races, wins and podiums."""
    rows = distinct_results(tables).join(tables.races.select("raceId", "year"), "raceId", "inner")
    return rows.groupBy("driverId", "year").agg(
        F.sum("points").cast("double").alias("points"),
        F.count_distinct("raceId").alias("races"),
        F.count_if(F.col("position") == F.lit("1")).alias("wins"),
        F.count_if(F.col("position").isin("1", "2", "3")).alias("podiums"),
    )


@racing_job
def constructor_season_points(tables: RacingTables) -> DataFrame:
    """Per team and season: official points, races and penalised rows."""
    rows = tables.constructor_results.join(tables.races.select("raceId", "year"), "raceId", "inner")
    agg = rows.groupBy("constructorId", "year").agg(
        F.sum("points").cast("double").alias("points"),
        F.count_distinct("raceId").alias("races"),
        F.count_if(F.col("status") == F.lit(PENALTY_STATUS)).alias("penalties"),
    )
    teams = tables.constructors.select("constructorId", "name")
    return agg.join(teams, "constructorId", "left").select(
        "constructorId", "name", "year", "points", "races", "penalties"
    )


@racing_job
def constructor_points_reconciliation(tables: RacingTables) -> DataFrame:
    """Race and team pairs whose official points differ from their cars' points."""
    official = tables.constructor_results.groupBy("raceId", "constructorId").agg(
        F.sum("points").cast("double").alias("official_points"),
        F.min("status").alias("status"),
    )
    cars = distinct_results(tables).groupBy("raceId", "constructorId").agg(
        F.sum("points").cast("double").alias("car_points")
    )
    both = official.join(cars, ["raceId", "constructorId"], "full_outer")
    differs = (
        F.col("official_points").isNull()
        | F.col("car_points").isNull()
        | (F.abs(F.col("official_points") - F.col("car_points")) > F.lit(1e-6))
    )
    return both.where(differs).select(
        "raceId", "constructorId", "official_points", "car_points", "status"
    )


@racing_job
def driver_careers(tables: RacingTables) -> DataFrame:
    """Per driver: first and last race, seasons, races, finishes and age at debut."""
    careers = driver_entries(tables).groupBy("driverId").agg(
        F.min("date").alias("first_race_date"),
        F.max("date").alias("last_race_date"),
        F.count_distinct("year").alias("seasons"),
        F.count_distinct("raceId").alias("races"),
        F.sum("label").cast("bigint").alias("finishes"),
    )
    births = driver_details(tables).select("driverId", "dob_date")
    return careers.join(births, "driverId", "left").select(
        "driverId", "first_race_date", "last_race_date", "seasons", "races", "finishes",
        age_in_years("dob_date", "first_race_date").alias("debut_age"),
    )


@racing_job
def race_field_sizes(tables: RacingTables) -> DataFrame:
    """Per race: cars, finishers and classified cars; 0 for races without results."""
    entries = labelled_entries(tables)
    classified = F.col("position").isNotNull() & (F.col("position") != F.lit("NA"))
    return entries.groupBy("raceId", "year", "date").agg(
        F.count("resultId").alias("cars"),
        F.count_if(F.col("label") == 1).alias("finishers"),
        F.count_if(F.col("resultId").isNotNull() & classified).alias("classified"),
    )


@racing_job
def unrun_races(tables: RacingTables) -> DataFrame:
    """Races without results; ``scheduled`` when dated after the last race with results."""
    races = tables.races
    raced = races.join(tables.race_results.select("raceId"), "raceId", "left_semi")
    last_run = raced.agg(F.max("date")).scalar()
    return races.join(tables.race_results.select("raceId"), "raceId", "left_anti").select(
        "raceId", "year", "circuitId", "name", "date",
        F.coalesce(F.col("date") > last_run, F.lit(False)).alias("scheduled"),
    )


@racing_job
def season_finish_trend(tables: RacingTables) -> DataFrame:
    """Per season: races run and unrun, results, finishes and finish share."""
    entries = labelled_entries(tables)
    has_result = F.col("resultId").isNotNull()
    return (
        entries.groupBy("year")
        .agg(
            F.count_distinct(F.when(has_result, F.col("raceId"))).alias("races_run"),
            F.count_if(~has_result).alias("races_unrun"),
            F.count("resultId").alias("results"),
            F.count_if(F.col("label") == 1).alias("finishes"),
        )
        .withColumn("finish_share", _share("finishes", "results"))
    )


@racing_job
def race_preview(tables: RacingTables, n: int = 20) -> DataFrame:
    """The first ``n`` races by (year, round, raceId) with their 1-based rank."""
    order = [F.col("year"), F.col("round"), F.col("raceId")]
    first = tables.races.orderBy(*order).limit(n)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "raceId", "year", "round", "circuitId", "name", "date", "time", "url")


@racing_job
def duplicate_entry_audit(tables: RacingTables) -> DataFrame:
    """Race and driver pairs holding two or more distinct results."""
    return (
        distinct_results(tables).groupBy("raceId", "driverId")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.min("resultId").alias("first_result"),
            F.max("resultId").alias("last_result"),
        )
        .where(F.col("results") >= 2)
    )


@racing_job
def teammate_battles(tables: RacingTables) -> DataFrame:
    """Per driver and season: races with a team-mate, team-mates faced and
    team-mates beaten on finishing order, and the share beaten.

    A driver's best car counts when they held two in one race. Team-mates are
    ranked inside each (race, team), a group no larger than a team's entry,
    so no pairs are formed.
    """
    best = driver_entries(tables).groupBy("raceId", "year", "constructorId", "driverId").agg(
        F.min("positionOrder").alias("_best")
    )
    team = Window.partitionBy("raceId", "constructorId")
    ranked = best.withColumn("_cars", F.count(F.lit(1)).over(team)).withColumn(
        "_place", F.row_number().over(team.orderBy("_best", "driverId"))
    )
    rows = ranked.where(F.col("_cars") > 1).withColumn("_beaten", F.col("_cars") - F.col("_place"))
    return (
        rows.groupBy("driverId", "year")
        .agg(
            F.count_distinct("raceId").alias("races"),
            F.sum(F.col("_cars") - 1).cast("bigint").alias("teammates_faced"),
            F.sum("_beaten").cast("bigint").alias("teammates_beaten"),
        )
        .withColumn("beaten_share", _share("teammates_beaten", "teammates_faced"))
    )


@racing_job
def points_standings(tables: RacingTables) -> DataFrame:
    """Championship table after every round: each driver's points so far in the
    season and place in the standings. Drivers who miss a round stay listed."""
    championship = read_table(tables.spark, tables.root, "championship_races", tables.fmt, CHAMPIONSHIP_RACES)
    season = ["championshipId", "year"]
    scored = (
        distinct_results(tables).select("raceId", "driverId", "points")
        .join(tables.races.select("raceId", "year", "round"), "raceId")
        .join(championship, "raceId")
        .groupBy(*season, "round", "driverId")
        .agg(F.sum("points").alias("_scored"))
    )
    driver = Window.partitionBy(*season, "driverId").orderBy("round")
    totals = scored.select(
        *season, "driverId", F.round(F.sum("_scored").over(driver), 6).alias("points"),
        F.col("round").alias("_from"), F.lead("round").over(driver).alias("_until"))
    # A total holds from the round in which it was reached up to the driver's next one.
    holds = (F.col("round") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("round") < F.col("_until")))
    table = totals.join(scored.select(*season, "round").distinct(), season).where(holds)
    standing = F.rank().over(Window.partitionBy(*season, "round").orderBy(F.desc("points"))).cast("bigint")
    return table.select(*season, "round", "driverId", "points", standing.alias("standing"))


#: Status texts of cars that were still running at the end: on the lead lap, or some laps behind.
RUNNING_STATUS = r"^(Finished|\+[0-9]+ Laps?)$"


@racing_job
def team_reliability_curve(tables: RacingTables) -> DataFrame:
    """Chance that a team's car is still running after a number of laps. Cars that ran to the
    end count as long as they ran. Results with an unknown status are left out."""
    cars = results_with_status(tables).where("status is not null")
    per_lap = cars.groupBy("constructorId", "laps").agg(
        F.count(F.lit(1)).alias("_cars"), F.count_if(~F.col("status").rlike(RUNNING_STATUS)).alias("dropped_out"))
    # One row for each team and number of laps, at most a race distance.
    team = Window.partitionBy("constructorId").orderBy("laps")
    at_risk = F.sum("_cars").over(team.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    running = F.product(1 - F.col("dropped_out") / F.col("at_risk")).over(team.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_lap.withColumn("at_risk", at_risk).where("dropped_out > 0").select(
        "constructorId", "laps", "at_risk", "dropped_out", running.alias("survival"))


# ---------------------------------------------------------------------------
# Validation and quarantine
# ---------------------------------------------------------------------------


def result_checks(tables: RacingTables) -> DataFrame:
    """One row per stored resultId with its stored row count and failed checks."""
    per_result = tables.race_results.groupBy("resultId").agg(
        F.count(F.lit(1)).alias("rows"),
        # Rows with the same resultId are copies of each other.
        F.first(F.struct(*tables.race_results.columns)).alias("row"),
    ).select("rows", "row", "row.resultId", "row.raceId", "row.driverId", "row.statusId", "row.milliseconds")
    known_race = tables.races.select("raceId", F.lit(True).alias("_race"))
    known_driver = tables.drivers.select("driverId", F.lit(True).alias("_driver"))
    known_status = tables.status_codes.select("statusId", F.lit(True).alias("_status"))
    checked = (
        per_result.join(known_race, "raceId", "left")
        .join(known_driver, "driverId", "left")
        .join(known_status, "statusId", "left")
    )
    ms = F.col("milliseconds")
    bad_ms = ms.isNotNull() & (ms != F.lit("NA")) & ~ms.rlike(DIGITS_PATTERN)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("rows") > 1, F.lit("repeat")),
            F.when(F.col("_race").isNull(), F.lit("unknown_race")),
            F.when(F.col("_driver").isNull(), F.lit("unknown_driver")),
            F.when(F.col("_status").isNull(), F.lit("unknown_status")),
            F.when(bad_ms, F.lit("bad_milliseconds")),
        )
    )
    return checked.withColumn("reasons", reasons)


@racing_job
def results_validation(tables: RacingTables) -> DataFrame:
    """Failed checks per stored resultId: repeat, unknown race, driver or code,
    or unreadable milliseconds. Writes results that pass every check but
    ``repeat``, once each, to a clean results table and every failing row with
    its reasons to a quarantine table."""
    store = tables.store
    # Both outputs come from the stored outcome of one pass over the results.
    checks = store.write(result_checks(tables).select("resultId", "rows", "row", "reasons"), "results_checked", final=True)
    store.write(clean_results_table(tables, checks), "results_clean", final=True)
    failed = checks.where(F.size("reasons") > 0)
    quarantine = store.write(failed.select("row.*", "reasons", "rows"), "results_quarantine", final=True)
    return quarantine.select("resultId", F.explode("reasons").alias("reason"), F.col("rows").cast("bigint"))


def clean_results_table(tables: RacingTables, checks: DataFrame | None = None) -> DataFrame:
    """Results that pass every check but ``repeat``, one row per resultId."""
    checks = checks if checks is not None else result_checks(tables)
    return checks.where(F.size(F.array_remove("reasons", "repeat")) == 0).select("row.*")


# ---------------------------------------------------------------------------
# SQL statements of the same results, used to test the jobs.
# ---------------------------------------------------------------------------

DRIVER_SEASON_SUMMARY_SQL = with_entries(
    """
SELECT driverId, year, count(DISTINCT raceId) AS races, count(*) AS results,
       CAST(sum(label) AS BIGINT) AS finishes, CAST(sum(label) AS DOUBLE) / count(*) AS finish_share
FROM driver_entries GROUP BY driverId, year
"""
)

CIRCUIT_FINISH_RATES_SQL = with_entries(
    """
SELECT e.circuitId, c.name AS circuit_name, count(DISTINCT e.raceId) AS races, count(*) AS results,
       CAST(sum(e.label) AS BIGINT) AS finishes, CAST(sum(e.label) AS DOUBLE) / count(*) AS finish_share
FROM driver_entries e LEFT JOIN circuits c ON c.circuitId = e.circuitId
GROUP BY e.circuitId, c.name
"""
)

NATIONALITY_FINISH_RATES_SQL = with_entries(
    """
SELECT coalesce(d.nationality, 'unknown') AS nationality, count(DISTINCT e.driverId) AS drivers,
       count(*) AS results, CAST(sum(e.label) AS BIGINT) AS finishes,
       CAST(sum(e.label) AS DOUBLE) / count(*) AS finish_share
FROM driver_entries e LEFT JOIN drivers d ON d.driverId = e.driverId
GROUP BY 1
"""
)

STATUS_BREAKDOWN_SQL = """
WITH r AS (SELECT DISTINCT * FROM race_results)
SELECT r.statusId, s.status, count(*) AS results,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM r) AS share,
       coalesce(s.status = 'Finished', false) AS finished
FROM r LEFT JOIN status_codes s ON s.statusId = r.statusId
GROUP BY r.statusId, s.status
"""

GRID_FINISH_RATES_SQL = """
WITH r AS (SELECT DISTINCT * FROM race_results)
SELECT r.grid, count(*) AS results, count(*) FILTER (WHERE s.status = 'Finished') AS finishes,
       CAST(count(*) FILTER (WHERE s.status = 'Finished') AS DOUBLE) / count(*) AS finish_share
FROM r LEFT JOIN status_codes s ON s.statusId = r.statusId
GROUP BY r.grid
"""

CONSTRUCTOR_FINISH_RATES_SQL = """
WITH r AS (SELECT DISTINCT * FROM race_results)
SELECT r.constructorId, c.name, count(*) AS results,
       count(*) FILTER (WHERE s.status = 'Finished') AS finishes,
       CAST(count(*) FILTER (WHERE s.status = 'Finished') AS DOUBLE) / count(*) AS finish_share,
       count(DISTINCT r.driverId) AS drivers
FROM r LEFT JOIN status_codes s ON s.statusId = r.statusId
LEFT JOIN constructors c ON c.constructorId = r.constructorId
GROUP BY r.constructorId, c.name
"""

DRIVER_SEASON_POINTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM race_results)
SELECT r.driverId, a.year, CAST(sum(r.points) AS DOUBLE) AS points, count(DISTINCT r.raceId) AS races,
       count(*) FILTER (WHERE r.position = '1') AS wins,
       count(*) FILTER (WHERE r.position IN ('1', '2', '3')) AS podiums
FROM r JOIN races a ON a.raceId = r.raceId
GROUP BY r.driverId, a.year
"""

CONSTRUCTOR_SEASON_POINTS_SQL = """
SELECT cr.constructorId, c.name, a.year, CAST(sum(cr.points) AS DOUBLE) AS points,
       count(DISTINCT cr.raceId) AS races, count(*) FILTER (WHERE cr.status = 'D') AS penalties
FROM constructor_results cr JOIN races a ON a.raceId = cr.raceId
LEFT JOIN constructors c ON c.constructorId = cr.constructorId
GROUP BY cr.constructorId, c.name, a.year
"""

CONSTRUCTOR_POINTS_RECONCILIATION_SQL = """
WITH o AS (
    SELECT raceId, constructorId, CAST(sum(points) AS DOUBLE) AS official_points, min(status) AS status
    FROM constructor_results GROUP BY raceId, constructorId
),
c AS (
    SELECT raceId, constructorId, CAST(sum(points) AS DOUBLE) AS car_points
    FROM (SELECT DISTINCT * FROM race_results) GROUP BY raceId, constructorId
)
SELECT coalesce(o.raceId, c.raceId) AS raceId, coalesce(o.constructorId, c.constructorId) AS constructorId,
       o.official_points, c.car_points, o.status
FROM o FULL OUTER JOIN c ON o.raceId = c.raceId AND o.constructorId = c.constructorId
WHERE o.official_points IS NULL OR c.car_points IS NULL OR abs(o.official_points - c.car_points) > 1e-6
"""

DRIVER_CAREERS_SQL = with_entries(
    """
SELECT e.driverId, min(e.date) AS first_race_date, max(e.date) AS last_race_date,
       count(DISTINCT e.year) AS seasons, count(DISTINCT e.raceId) AS races,
       CAST(sum(e.label) AS BIGINT) AS finishes,
       CAST(round(datediff('day', any_value(d.dob_date), min(e.date)) / 365.0) AS DOUBLE) AS debut_age
FROM driver_entries e LEFT JOIN driver_dob d ON d.driverId = e.driverId
GROUP BY e.driverId
"""
)

RACE_FIELD_SIZES_SQL = with_entries(
    """
SELECT raceId, year, date, count(resultId) AS cars,
       count(*) FILTER (WHERE label = 1) AS finishers,
       count(*) FILTER (WHERE resultId IS NOT NULL AND position IS NOT NULL AND position <> 'NA') AS classified
FROM entries GROUP BY raceId, year, date
"""
)

UNRUN_RACES_SQL = """
SELECT raceId, year, circuitId, name, date,
       coalesce(date > (SELECT max(date) FROM races WHERE raceId IN (SELECT raceId FROM race_results)), false)
           AS scheduled
FROM races WHERE raceId NOT IN (SELECT raceId FROM race_results)
"""

SEASON_FINISH_TREND_SQL = with_entries(
    """
SELECT year, count(DISTINCT raceId) FILTER (WHERE resultId IS NOT NULL) AS races_run,
       count(*) FILTER (WHERE resultId IS NULL) AS races_unrun,
       count(resultId) AS results, count(*) FILTER (WHERE label = 1) AS finishes,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / nullif(count(resultId), 0) AS finish_share
FROM entries GROUP BY year
"""
)

RACE_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY year, round, raceId) AS INTEGER) AS rank,
       raceId, year, round, circuitId, name, date, time, url
FROM races ORDER BY year, round, raceId LIMIT 20
"""

DUPLICATE_ENTRY_AUDIT_SQL = """
SELECT raceId, driverId, count(DISTINCT resultId) AS results, min(resultId) AS first_result,
       max(resultId) AS last_result
FROM race_results GROUP BY raceId, driverId HAVING count(DISTINCT resultId) >= 2
"""

RESULTS_VALIDATION_SQL = """
WITH per AS (
    SELECT resultId, count(*) AS n, any_value(raceId) AS raceId, any_value(driverId) AS driverId,
           any_value(statusId) AS statusId, any_value(milliseconds) AS ms
    FROM race_results GROUP BY resultId
)
SELECT resultId, 'repeat' AS reason, n AS rows FROM per WHERE n > 1
UNION ALL SELECT resultId, 'unknown_race', n FROM per WHERE raceId NOT IN (SELECT raceId FROM races)
UNION ALL SELECT resultId, 'unknown_driver', n FROM per WHERE driverId NOT IN (SELECT driverId FROM drivers)
UNION ALL SELECT resultId, 'unknown_status', n FROM per WHERE statusId NOT IN (SELECT statusId FROM status_codes)
UNION ALL SELECT resultId, 'bad_milliseconds', n FROM per
    WHERE ms IS NOT NULL AND ms <> 'NA' AND NOT regexp_full_match(ms, '[0-9]+')
"""


TEAMMATE_BATTLES_SQL = with_entries(
    """
SELECT driverId, year, count(DISTINCT raceId) AS races, CAST(sum(cars - 1) AS BIGINT) AS teammates_faced,
       CAST(sum(cars - place) AS BIGINT) AS teammates_beaten,
       CAST(sum(cars - place) AS DOUBLE) / sum(cars - 1) AS beaten_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY raceId, constructorId) AS cars,
           row_number() OVER (PARTITION BY raceId, constructorId ORDER BY best, driverId) AS place
    FROM (
        SELECT e.raceId, e.year, r.constructorId, e.driverId, min(r.positionOrder) AS best
        FROM driver_entries e JOIN (SELECT DISTINCT resultId, constructorId, positionOrder FROM race_results) r
             ON r.resultId = e.resultId
        GROUP BY e.raceId, e.year, r.constructorId, e.driverId
    )
)
WHERE cars > 1
GROUP BY driverId, year
"""
)

POINTS_STANDINGS_SQL = """
WITH scored AS (
    SELECT c.championshipId, a.year, a.round, r.driverId, r.points
    FROM (SELECT DISTINCT * FROM race_results) r JOIN races a ON a.raceId = r.raceId
    JOIN championship_races c ON c.raceId = r.raceId
),
totals AS (
    SELECT n.championshipId, n.year, n.round, s.driverId, round(CAST(sum(s.points) AS DOUBLE), 6) AS points
    FROM (SELECT DISTINCT championshipId, year, round FROM scored) n JOIN scored s
      ON s.championshipId = n.championshipId AND s.year = n.year AND s.round <= n.round
    GROUP BY n.championshipId, n.year, n.round, s.driverId
)
SELECT *, 1 + (SELECT count(*) FROM totals b WHERE b.championshipId = a.championshipId AND b.year = a.year
               AND b.round = a.round AND b.points > a.points) AS standing
FROM totals a
"""

TEAM_RELIABILITY_CURVE_SQL = """
WITH cars AS (
    SELECT constructorId, laps, NOT regexp_full_match(status, 'Finished|\\+[0-9]+ Laps?') AS dropped
    FROM (SELECT DISTINCT * FROM race_results) JOIN status_codes USING (statusId)
),
steps AS (
    SELECT constructorId, laps, count(*) AS dropped_out,
           (SELECT count(*) FROM cars c WHERE c.constructorId = d.constructorId AND c.laps >= d.laps) AS at_risk
    FROM cars d WHERE dropped GROUP BY constructorId, laps
)
SELECT constructorId, laps, at_risk, dropped_out,
       (SELECT product(1 - s.dropped_out / s.at_risk) FROM steps s WHERE s.constructorId = t.constructorId AND s.laps <= t.laps) AS survival
FROM steps t
"""
