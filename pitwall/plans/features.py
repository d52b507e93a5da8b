"""Feature tables of the two forecasting tasks.

* finish features: for each entry in the seasons of a named race - circuit,
  season, round, earlier finishes, age and nationality - with the label;
* race candidates: every driver who can be scored for an unrun race;
* pit features: entry features over all seasons plus the pit-stop count.

Each comes in a corrected form and a ``legacy`` form that reproduces the
first version of the feature, whose running count ordered history by raceId
and included the current race (so it leaks the label), whose pit total
summed stop ordinals, and whose candidates took lifetime totals and an
``unknown`` nationality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import age_in_years
from pitwall.operators.pairing import pair_with_dates
from pitwall.plans.base import racing_job
from pitwall.plans.entries import (
    DEFAULT_RACE_NAME,
    career_totals,
    driver_details,
    driver_entries,
    entry_history,
    kept_seasons,
    with_entries,
)
from pitwall.sources.tables import RacingTables

UNKNOWN_NATIONALITY = "unknown"
TARGET_CIRCUIT = 24
TARGET_YEAR = 2018

FEATURE_COLUMNS = [
    "resultId", "circuitId", "driverId", "year", "date", "raceId", "round",
    "acc_finished", "age", "nationality", "label",
]
CANDIDATE_COLUMNS = [
    "driverId", "raceId", "circuitId", "year", "round", "date",
    "acc_finished", "age", "nationality", "label",
]


def feature_base(tables: RacingTables, legacy: bool = False) -> DataFrame:
    """Entry history with the driver's birth date, age on race day and nationality."""

    def build() -> DataFrame:
        details = driver_details(tables).withColumn("_known_driver", F.lit(True))
        joined = entry_history(tables, legacy).join(details, "driverId", "left")
        return joined.withColumn("age", age_in_years("dob_date", "date"))

    return tables.memo(("feature_base", legacy), build)


def finish_feature_rows(tables: RacingTables, race_name: str, legacy: bool) -> DataFrame:
    def build() -> DataFrame:
        rows = feature_base(tables, legacy).join(kept_seasons(tables, race_name), "year", "left_semi")
        rows = rows.withColumn(
            "nationality", F.coalesce(F.col("nationality"), F.lit(UNKNOWN_NATIONALITY))
        )
        return rows.where(F.col("age").isNotNull()).select(*FEATURE_COLUMNS)

    return tables.memo(("finish_features", race_name, legacy), build)


@racing_job
def finish_features(tables: RacingTables, race_name: str = DEFAULT_RACE_NAME) -> DataFrame:
    """Finish-model rows: entries of the seasons holding ``race_name``, with
    earlier finishes over all seasons, age and nationality; complete rows only."""
    return finish_feature_rows(tables, race_name, legacy=False)


@racing_job
def finish_features_legacy(tables: RacingTables, race_name: str = DEFAULT_RACE_NAME) -> DataFrame:
    """Finish-model rows with the legacy running count (raceId order, current race included)."""
    return finish_feature_rows(tables, race_name, legacy=True)


# ---------------------------------------------------------------------------
# Candidates for an unrun race
# ---------------------------------------------------------------------------


def target_races(tables: RacingTables, circuit: int, year: int) -> DataFrame:
    return tables.races.where(
        (F.col("circuitId") == F.lit(circuit)) & (F.col("year") == F.lit(year))
    ).select(
        F.col("raceId").alias("t_raceId"),
        F.col("circuitId").alias("t_circuitId"),
        F.col("year").alias("t_year"),
        F.col("round").alias("t_round"),
        F.col("date").alias("t_date"),
    )


def _candidate_rows(paired: DataFrame, tables: RacingTables, legacy: bool) -> DataFrame:
    details = driver_details(tables).where(F.col("dob_date").isNotNull())
    rows = paired.join(details, "driverId", "inner")
    nationality = (
        F.lit(UNKNOWN_NATIONALITY)
        if legacy
        else F.coalesce(F.col("nationality"), F.lit(UNKNOWN_NATIONALITY))
    )
    return rows.select(
        "driverId",
        F.col("t_raceId").alias("raceId"),
        F.col("t_circuitId").alias("circuitId"),
        F.col("t_year").alias("year"),
        F.col("t_round").alias("round"),
        F.col("t_date").alias("date"),
        F.col("acc_finished").cast("bigint").alias("acc_finished"),
        age_in_years("dob_date", "t_date").alias("age"),
        nationality.alias("nationality"),
        F.lit(-1.0).alias("label"),
    )


def race_candidate_rows(tables: RacingTables, circuit: int, year: int, legacy: bool) -> DataFrame:
    def build() -> DataFrame:
        targets = target_races(tables, circuit, year)
        if legacy:
            dated = pair_with_dates(career_totals(tables), targets, "t_date")
        else:
            # Finishes per driver and day first: bounded by calendar days per
            # driver, so the pairing never sees one driver's whole result list.
            daily = driver_entries(tables).groupBy("driverId", "date").agg(
                F.sum("label").alias("_day_finishes")
            )
            dated = (
                pair_with_dates(daily, targets, "t_date", F.col("date") < F.col("t_date"))
                .groupBy("driverId", "t_date")
                .agg(F.sum("_day_finishes").alias("acc_finished"))
            )
        return _candidate_rows(dated.join(targets, "t_date"), tables, legacy).select(*CANDIDATE_COLUMNS)

    return tables.memo(("race_candidates", circuit, year, legacy), build)


@racing_job
def race_candidates(
    tables: RacingTables, circuit: int = TARGET_CIRCUIT, year: int = TARGET_YEAR, entrants: DataFrame | None = None
) -> DataFrame:
    """Drivers who can be scored for the unrun race(s) at ``circuit`` in ``year``:
    a result before the race and a readable birth date. Finishes before the
    race, age on race day, nationality (NULL as ``unknown``), label -1.
    With ``entrants``, a table holding the ``driverId`` of everyone on the entry
    list, only they are scored."""
    rows = race_candidate_rows(tables, circuit, year, legacy=False)
    return rows if entrants is None else rows.join(entrants.select("driverId"), "driverId", "left_semi")


@racing_job
def race_candidates_legacy(
    tables: RacingTables, circuit: int = TARGET_CIRCUIT, year: int = TARGET_YEAR
) -> DataFrame:
    """Candidates as first built: lifetime totals and ``unknown`` nationality."""
    return race_candidate_rows(tables, circuit, year, legacy=True)


# ---------------------------------------------------------------------------
# Pit stops
# ---------------------------------------------------------------------------


STOP_KEY = ["raceId", "driverId", "stop"]


def distinct_stops(tables: RacingTables) -> DataFrame:
    """Pit-stop rows with exact repeats removed, partitioned by race."""

    def build() -> DataFrame:
        # Rows equal in (raceId, driverId, stop) are copies.
        return tables.pit_stops.repartition("raceId").dropDuplicates(STOP_KEY)

    return tables.memo("distinct_stops", build)


def stop_totals(tables: RacingTables, legacy: bool) -> DataFrame:
    def build() -> DataFrame:
        # De-duplication and the per-car total share one shuffle by race: a
        # race partition holds every row of its cars.
        total = F.sum("stop") if legacy else F.count(F.lit(1))
        return distinct_stops(tables).groupBy("raceId", "driverId").agg(
            total.cast("bigint").alias("N_stop")
        )

    return tables.memo(("pit_totals", legacy), build)


@racing_job
def pit_stop_totals(tables: RacingTables) -> DataFrame:
    """Number of distinct recorded stops per race and driver."""
    return stop_totals(tables, legacy=False)


@racing_job
def pit_stop_totals_legacy(tables: RacingTables) -> DataFrame:
    """Sum of the distinct stop ordinals per race and driver (1+2+3 = 6 for three stops)."""
    return stop_totals(tables, legacy=True)


def pit_feature_rows(tables: RacingTables, legacy: bool) -> DataFrame:
    def build() -> DataFrame:
        rows = feature_base(tables, legacy).join(
            stop_totals(tables, legacy), ["raceId", "driverId"], "left"
        )
        rows = rows.withColumn("N_stop", F.coalesce(F.col("N_stop"), F.lit(0).cast("bigint")))
        rows = rows.where(F.col("age").isNotNull() & F.col("nationality").isNotNull())
        return rows.select(*FEATURE_COLUMNS, "N_stop")

    return tables.memo(("pit_features", legacy), build)


@racing_job
def pit_features(tables: RacingTables, recorded_only: bool = False) -> DataFrame:
    """Pit-model rows over all seasons: entry features plus N_stop (0 when no
    stop is recorded). Rows without nationality or age are dropped. With
    ``recorded_only``, so are races without any recorded stop, such as those
    run before stops were recorded."""
    rows = pit_feature_rows(tables, legacy=False)
    if recorded_only:
        rows = rows.join(distinct_stops(tables).select("raceId"), "raceId", "left_semi").select(rows.columns)
    return rows


@racing_job
def pit_features_legacy(tables: RacingTables) -> DataFrame:
    """Pit-model rows with the legacy running count and legacy stop sums."""
    return pit_feature_rows(tables, legacy=True)


# ---------------------------------------------------------------------------
# Recent form
# ---------------------------------------------------------------------------

FORM_DAYS = 365


def form_before(entries: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and race day: results and finishes of the year before and of
    all time before, and days since the race before.

    Results are summed per day first, so a key has at most one row per
    calendar day in its window, however many results it has.
    """
    daily = entries.groupBy(key, "date").agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_f"))
    days = daily.withColumn("_day", F.unix_date("date"))
    history = Window.partitionBy(key).orderBy("_day")
    year, ever = history.rangeBetween(-FORM_DAYS, -1), history.rangeBetween(Window.unboundedPreceding, -1)
    return days.select(
        key, "date",
        F.coalesce(F.sum("_n").over(year), F.lit(0)).alias("year_results"),
        F.try_divide(F.sum("_f").over(year).cast("double"), F.sum("_n").over(year)).alias("year_share"),
        F.try_divide(F.sum("_f").over(ever).cast("double"), F.sum("_n").over(ever)).alias("share"),
        (F.col("_day") - F.max("_day").over(ever)).cast("int").alias("days_since"),
    )


@racing_job
def entry_form_features(tables: RacingTables) -> DataFrame:
    """Form before each entry: the driver's results, finish share and rest days,
    and the finish shares of the team and of the circuit. Only races of earlier
    days count; driver and team look back a year, the circuit over all time."""
    entries = driver_entries(tables).select("resultId", "raceId", "driverId", "constructorId", "circuitId", "date", "label")
    driver = form_before(entries, "driverId").select(
        "driverId", "date", F.col("year_results").alias("driver_results"),
        F.col("year_share").alias("driver_finish_share"), F.col("days_since").alias("days_since_race"))
    team = form_before(entries, "constructorId").select("constructorId", "date", F.col("year_share").alias("team_finish_share"))
    circuit = form_before(entries, "circuitId").select("circuitId", "date", F.col("share").alias("circuit_finish_share"))
    return (
        entries.join(driver, ["driverId", "date"])
        .join(team, ["constructorId", "date"])
        .join(circuit, ["circuitId", "date"])
        .select("resultId", "raceId", "driverId", "driver_results", "driver_finish_share", "team_finish_share",
                "circuit_finish_share", "days_since_race")
    )


# ---------------------------------------------------------------------------
# SQL statements of the same results, used to test the jobs.
# ---------------------------------------------------------------------------

_FEATURES_SELECT = (
    "SELECT resultId, circuitId, driverId, year, date, raceId, round, acc_finished, age, "
    "coalesce(nationality, 'unknown') AS nationality, label FROM {src} "
    "WHERE year IN (SELECT year FROM seasons) AND age IS NOT NULL"
)

FINISH_FEATURES_SQL = with_entries(_FEATURES_SELECT.format(src="history"))
FINISH_FEATURES_LEGACY_SQL = with_entries(_FEATURES_SELECT.format(src="history_legacy"))

_TARGETS = (
    "targets AS (SELECT raceId, circuitId, year, round, date FROM races "
    "WHERE circuitId = 24 AND year = 2018)"
)

RACE_CANDIDATES_SQL = with_entries(
    """
SELECT h.driverId, t.raceId, t.circuitId, t.year, t.round, t.date,
       CAST(sum(h.label) AS BIGINT) AS acc_finished,
       CAST(round(datediff('day', d.dob_date, t.date) / 365.0) AS DOUBLE) AS age,
       coalesce(d.nationality, 'unknown') AS nationality, CAST(-1.0 AS DOUBLE) AS label
FROM targets t
JOIN driver_entries h ON h.date < t.date
JOIN driver_dob d ON d.driverId = h.driverId
WHERE d.dob_date IS NOT NULL
GROUP BY h.driverId, t.raceId, t.circuitId, t.year, t.round, t.date, d.dob_date, d.nationality
""",
    _TARGETS,
)

RACE_CANDIDATES_LEGACY_SQL = with_entries(
    """
SELECT c.driverId, t.raceId, t.circuitId, t.year, t.round, t.date,
       CAST(c.acc AS BIGINT) AS acc_finished,
       CAST(round(datediff('day', d.dob_date, t.date) / 365.0) AS DOUBLE) AS age,
       'unknown' AS nationality, CAST(-1.0 AS DOUBLE) AS label
FROM careers c CROSS JOIN targets t
JOIN driver_dob d ON d.driverId = c.driverId
WHERE d.dob_date IS NOT NULL
""",
    _TARGETS,
    "careers AS (SELECT driverId, sum(label) AS acc FROM driver_entries GROUP BY driverId)",
)

PIT_STOP_TOTALS_SQL = (
    "SELECT raceId, driverId, CAST(count(DISTINCT stop) AS BIGINT) AS N_stop "
    "FROM pit_stops GROUP BY raceId, driverId"
)

PIT_STOP_TOTALS_LEGACY_SQL = (
    "SELECT raceId, driverId, CAST(sum(stop) AS BIGINT) AS N_stop "
    "FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY raceId, driverId"
)

_PIT_SELECT = """
SELECT h.resultId, h.circuitId, h.driverId, h.year, h.date, h.raceId, h.round, h.acc_finished,
       h.age, h.nationality, h.label, CAST(coalesce(p.N_stop, 0) AS BIGINT) AS N_stop
FROM {src} h LEFT JOIN pit_totals p ON p.raceId = h.raceId AND p.driverId = h.driverId
WHERE h.age IS NOT NULL AND h.nationality IS NOT NULL
"""

PIT_FEATURES_SQL = with_entries(
    _PIT_SELECT.format(src="history"), f"pit_totals AS ({PIT_STOP_TOTALS_SQL})"
)
PIT_FEATURES_LEGACY_SQL = with_entries(
    _PIT_SELECT.format(src="history_legacy"), f"pit_totals AS ({PIT_STOP_TOTALS_LEGACY_SQL})"
)

ENTRY_FORM_FEATURES_SQL = with_entries(
    """
SELECT e.resultId, e.raceId, e.driverId,
       (SELECT count(*) FROM teamed d WHERE d.driverId = e.driverId AND d.date < e.date AND d.date >= e.date - 365)
           AS driver_results,
       (SELECT avg(label) FROM teamed d WHERE d.driverId = e.driverId AND d.date < e.date AND d.date >= e.date - 365)
           AS driver_finish_share,
       (SELECT avg(label) FROM teamed d
        WHERE d.constructorId = e.constructorId AND d.date < e.date AND d.date >= e.date - 365) AS team_finish_share,
       (SELECT avg(label) FROM teamed d WHERE d.circuitId = e.circuitId AND d.date < e.date) AS circuit_finish_share,
       CAST(e.date - (SELECT max(date) FROM teamed d WHERE d.driverId = e.driverId AND d.date < e.date) AS INTEGER)
           AS days_since_race
FROM teamed e
""",
    "teamed AS (SELECT e.*, r.constructorId FROM driver_entries e "
    "JOIN (SELECT DISTINCT resultId, constructorId FROM race_results) r ON r.resultId = e.resultId)",
)
