"""Labelled race entries and the per-driver history built on them.

An *entry* is one distinct race result joined to its race, labelled 1 when
the car finished (status text exactly ``Finished``) and 0 otherwise. A race
with no result contributes one placeholder entry with NULL result columns,
so scheduled and called-off races stay visible.

Exact repeated result rows are stored in the archive; rows that share a
``resultId`` are copies, so de-duplicating on ``(raceId, resultId)`` after
partitioning on ``raceId`` removes them inside the same shuffle that feeds
the race join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import age_in_years, clean_measure, is_missing, parse_dmy_date
from pitwall.operators.running import blocked_running_sum, block_of_integer
from pitwall.plans.base import racing_job
from pitwall.sources.schemas import RACING_SCHEMAS
from pitwall.sources.store import store_bucketed
from pitwall.sources.tables import RacingTables

DEFAULT_RACE_NAME = "Qaswa Bay Grand Prix"
FINISHED_STATUS = "Finished"
RACE_COLUMNS = ["raceId", "year", "round", "circuitId", "name", "date"]
ENTRY_COLUMNS = RACE_COLUMNS + ["resultId", "driverId", "statusId", "label"]
#: What the feature tables take from an entry.
HISTORY_COLUMNS = ["driverId", "raceId", "resultId", "label", "year", "round", "circuitId", "date"]
# Width of the raceId ranges that split a driver's history in the legacy
# running count, which is ordered by raceId alone.
LEGACY_RACE_BLOCK = 4096


# ---------------------------------------------------------------------------
# Loading and schema
# ---------------------------------------------------------------------------


@racing_job
def load_racing_tables(tables: RacingTables) -> DataFrame:
    """One row per table: stored rows (exact repeats included) and declared columns.
    A value that cannot take its column's declared type fails the job."""
    parts = []
    for name, schema in RACING_SCHEMAS.items():
        # A plain count reads no column; counting their values checks the columns that change type.
        counts = [F.count(F.lit(1)), F.lit(0), *[F.count(f"`{c}`") for c in tables.converted_columns(name)]]
        parts.append(
            tables.table(name).agg(
                F.lit(name).alias("table"),
                F.greatest(*counts).cast("bigint").alias("row_count"),
                F.lit(len(schema.fields)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@racing_job
def schema_report(tables: RacingTables) -> DataFrame:
    """Every column of the nine tables as read: table, 1-based position, name, type."""
    rows = []
    for name in RACING_SCHEMAS:
        for position, field in enumerate(tables.table(name).schema.fields, start=1):
            rows.append((name, position, field.name, field.dataType.simpleString()))
    return tables.spark.createDataFrame(
        rows, "table string, position int, column string, type string"
    )


# ---------------------------------------------------------------------------
# Entries
# ---------------------------------------------------------------------------


def distinct_results(tables: RacingTables) -> DataFrame:
    """Race results with exact repeats removed, partitioned by raceId."""

    def build() -> DataFrame:
        return tables.race_results.repartition("raceId").dropDuplicates(["raceId", "resultId"])

    return tables.memo("distinct_results", build)


def labelled_entries(tables: RacingTables) -> DataFrame:
    """Entries with every result column kept (placeholders included)."""

    def build() -> DataFrame:
        status = tables.status_codes.select("statusId", "status")
        results = distinct_results(tables).join(status, "statusId", "left").withColumn(
            "label", F.when(F.col("status") == F.lit(FINISHED_STATUS), F.lit(1)).otherwise(F.lit(0))
        )
        races = tables.races.select(*RACE_COLUMNS)
        joined = races.join(results.drop("status"), "raceId", "left")
        return joined.withColumn(
            "label", F.when(F.col("resultId").isNull(), F.lit(None)).otherwise(F.col("label")).cast("int")
        )

    return tables.memo("labelled_entries", build)


def driver_entries(tables: RacingTables) -> DataFrame:
    """Non-placeholder entries that carry a driver."""
    return labelled_entries(tables).where(F.col("driverId").isNotNull())


@racing_job
def race_entries(tables: RacingTables) -> DataFrame:
    """Every distinct result labelled finished (1) or not (0), plus one
    placeholder row per race without results."""
    return labelled_entries(tables).select(*ENTRY_COLUMNS)


def kept_seasons(tables: RacingTables, race_name: str) -> DataFrame:
    """Years that hold a race named exactly ``race_name``.

    At most one row per calendar year, so the table is safe to broadcast.
    """
    return F.broadcast(
        tables.races.where(F.col("name") == F.lit(race_name)).select("year").distinct()
    )


@racing_job
def seasons_with_race(tables: RacingTables, race_name: str = DEFAULT_RACE_NAME) -> DataFrame:
    """Entries (placeholders included) of the seasons that hold the named race."""
    return race_entries(tables).join(kept_seasons(tables, race_name), "year", "left_semi").select(
        *ENTRY_COLUMNS
    )


@racing_job
def clean_results(tables: RacingTables) -> DataFrame:
    """Entries with milliseconds, fastestLap and rank read as doubles (``NA`` is -1)."""
    entries = labelled_entries(tables)
    return entries.select(
        "raceId", "resultId", "driverId", "year", "round", "circuitId", "date", "label",
        clean_measure("milliseconds").alias("na_milliseconds"),
        clean_measure("fastestLap").alias("na_fastestLap"),
        clean_measure("rank").alias("na_rank"),
    )


def driver_details(tables: RacingTables) -> DataFrame:
    """Driver key, parsed birth date and nationality as stored."""
    return tables.drivers.select(
        "driverId", parse_dmy_date("dob").alias("dob_date"), "nationality"
    )


@racing_job
def driver_dob_parse(tables: RacingTables) -> DataFrame:
    """Each driver's text birth date read as a date, flagged when unreadable."""
    parsed = parse_dmy_date("dob")
    return tables.drivers.select(
        "driverId", "dob", parsed.alias("dob_date"), parsed.isNotNull().alias("readable")
    )


@racing_job
def driver_age(tables: RacingTables) -> DataFrame:
    """Age of the driver on race day for every entry with a driver."""
    joined = driver_entries(tables).join(
        driver_details(tables).select("driverId", "dob_date"), "driverId", "left"
    )
    return joined.select(
        "raceId", "resultId", "driverId", "date", "dob_date",
        age_in_years("dob_date", "date").alias("age"),
    )


# ---------------------------------------------------------------------------
# Finishes so far
# ---------------------------------------------------------------------------


def entry_history(tables: RacingTables, legacy: bool = False) -> DataFrame:
    """Driver entries with ``acc_finished``, over all seasons.

    Corrected: finishes in strictly earlier races, where earlier means an
    earlier date, or the same date and a smaller raceId. The driver's own
    race never counts. Legacy: the sum of label over the driver's results
    with raceId up to and including this one, the current race included.
    """

    def build() -> DataFrame:
        block = block_of_integer("raceId", LEGACY_RACE_BLOCK) if legacy else F.col("date")
        base = driver_entries(tables).select(*HISTORY_COLUMNS, block.alias("_block"))
        # De-duplicating results and joining races happens once, on the way to storage.
        base = store_bucketed(base, ["driverId", "_block"], "entry-history")
        return blocked_running_sum(
            base, ["driverId"], "_block", "raceId", "label", "acc_finished", inclusive=legacy
        ).drop("_block")

    return tables.memo(("entry_history", legacy), build)


@racing_job
def running_finishes(tables: RacingTables) -> DataFrame:
    """Per result: the driver's finishes in strictly earlier races, all seasons."""
    return entry_history(tables, legacy=False).select(
        "driverId", "raceId", "resultId", "label", "acc_finished"
    )


@racing_job
def running_finishes_legacy(tables: RacingTables) -> DataFrame:
    """Per result: finishes so far ordered by raceId, the current race included."""
    return entry_history(tables, legacy=True).select(
        "driverId", "raceId", "resultId", "label", "acc_finished"
    )


def career_totals(tables: RacingTables) -> DataFrame:
    def build() -> DataFrame:
        return driver_entries(tables).groupBy("driverId").agg(
            F.sum("label").cast("bigint").alias("acc_finished")
        )

    return tables.memo("career_totals", build)


@racing_job
def career_finishes(tables: RacingTables) -> DataFrame:
    """Lifetime finishes per driver over all distinct results."""
    return career_totals(tables)


@racing_job
def cohort_career_finishes(tables: RacingTables, race_name: str = DEFAULT_RACE_NAME) -> DataFrame:
    """Lifetime finishes of the drivers who raced in the seasons of the named race."""
    cohort = (
        driver_entries(tables)
        .join(kept_seasons(tables, race_name), "year", "left_semi")
        .select("driverId")
        .distinct()
    )
    return career_totals(tables).join(cohort, "driverId", "left_semi")


@racing_job
def results_missing_profile(tables: RacingTables, tokens: tuple[str, ...] = ("NA", "R")) -> DataFrame:
    """Share of missing values per column of the stored race results."""
    return missing_profile(tables.race_results, tokens)


def missing_profile(df: DataFrame, tokens: tuple[str, ...] = ("NA", "R")) -> DataFrame:
    """One row per column: the share of rows that are NULL, NaN (floating
    columns) or an exact token (text columns). One pass over the data."""
    fractions = [
        F.struct(
            F.lit(field.name).alias("column"),
            F.try_divide(
                F.count_if(is_missing(f"`{field.name}`", field.dataType, tokens)).cast("double"),
                F.count(F.lit(1)).cast("double"),
            ).alias("missing_fraction"),
        )
        for field in df.schema.fields
    ]
    return df.agg(F.array(*fractions).alias("_p")).select(F.inline("_p"))


# ---------------------------------------------------------------------------
# SQL statements of the same results, used to test the jobs.
# ---------------------------------------------------------------------------

ENTRIES_CTE = """
distinct_results AS (SELECT DISTINCT * FROM race_results),
entries AS (
    SELECT r.raceId, r.year, r.round, r.circuitId, r.name, r.date,
           x.resultId, x.driverId, x.statusId,
           x.milliseconds, x.fastestLap, x.rank, x.position,
           CAST(CASE WHEN x.resultId IS NULL THEN NULL
                     WHEN s.status = 'Finished' THEN 1 ELSE 0 END AS INTEGER) AS label
    FROM races r
    LEFT JOIN distinct_results x ON x.raceId = r.raceId
    LEFT JOIN status_codes s ON s.statusId = x.statusId
),
driver_entries AS (SELECT * FROM entries WHERE driverId IS NOT NULL),
driver_dob AS (
    SELECT driverId, nationality,
           CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(dob, '%d/%m/%Y') AS DATE) END AS dob_date
    FROM drivers
),
race_day AS (
    SELECT e.*, d.dob_date, d.nationality, d.driverId IS NOT NULL AS known_driver,
           CAST(round(datediff('day', d.dob_date, e.date) / 365.0) AS DOUBLE) AS age
    FROM driver_entries e LEFT JOIN driver_dob d ON d.driverId = e.driverId
),
finishes_per_race AS (
    SELECT driverId, date, raceId, sum(label) AS fin
    FROM driver_entries GROUP BY driverId, date, raceId
),
finishes_before AS (
    SELECT driverId, raceId,
           coalesce(sum(fin) OVER (PARTITION BY driverId ORDER BY date, raceId
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS acc
    FROM finishes_per_race
),
history AS (
    SELECT e.*, CAST(f.acc AS BIGINT) AS acc_finished
    FROM race_day e JOIN finishes_before f ON f.driverId = e.driverId AND f.raceId = e.raceId
),
history_legacy AS (
    SELECT e.*, CAST(sum(label) OVER (PARTITION BY driverId ORDER BY raceId) AS BIGINT) AS acc_finished
    FROM race_day e
),
seasons AS (SELECT DISTINCT year FROM races WHERE name = 'Qaswa Bay Grand Prix')
"""


def with_entries(select: str, *ctes: str) -> str:
    """A statement over the entry tables above, with extra named CTEs."""
    parts = [ENTRIES_CTE.strip()] + [c.strip() for c in ctes]
    return "WITH " + ",\n".join(parts) + "\n" + select.strip() + "\n"


LOAD_RACING_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST({len(schema.fields)} AS INTEGER) AS column_count FROM {name}"
    for name, schema in RACING_SCHEMAS.items()
)

RACE_ENTRIES_SQL = with_entries(
    "SELECT raceId, year, round, circuitId, name, date, resultId, driverId, statusId, label FROM entries"
)

SEASONS_WITH_RACE_SQL = with_entries(
    "SELECT raceId, year, round, circuitId, name, date, resultId, driverId, statusId, label "
    "FROM entries WHERE year IN (SELECT year FROM seasons)"
)

CLEAN_RESULTS_SQL = with_entries(
    """
SELECT raceId, resultId, driverId, year, round, circuitId, date, label,
       CASE WHEN milliseconds = 'NA' THEN -1.0 ELSE TRY_CAST(milliseconds AS DOUBLE) END AS na_milliseconds,
       CASE WHEN fastestLap = 'NA' THEN -1.0 ELSE TRY_CAST(fastestLap AS DOUBLE) END AS na_fastestLap,
       CASE WHEN rank = 'NA' THEN -1.0 ELSE TRY_CAST(rank AS DOUBLE) END AS na_rank
FROM entries
"""
)

DRIVER_AGE_SQL = with_entries("SELECT raceId, resultId, driverId, date, dob_date, age FROM race_day")

DRIVER_DOB_PARSE_SQL = with_entries(
    """
SELECT d.driverId, d.dob, p.dob_date, p.dob_date IS NOT NULL AS readable
FROM drivers d JOIN driver_dob p ON p.driverId = d.driverId
"""
)

RUNNING_FINISHES_SQL = with_entries(
    "SELECT driverId, raceId, resultId, label, acc_finished FROM history"
)

RUNNING_FINISHES_LEGACY_SQL = with_entries(
    "SELECT driverId, raceId, resultId, label, acc_finished FROM history_legacy"
)

CAREER_FINISHES_SQL = with_entries(
    "SELECT driverId, CAST(sum(label) AS BIGINT) AS acc_finished FROM driver_entries GROUP BY driverId"
)

COHORT_CAREER_FINISHES_SQL = with_entries(
    """
SELECT driverId, CAST(sum(label) AS BIGINT) AS acc_finished FROM driver_entries
WHERE driverId IN (SELECT driverId FROM driver_entries WHERE year IN (SELECT year FROM seasons))
GROUP BY driverId
"""
)


def _missing_sql(field) -> str:
    name = field.name
    type_name = field.dataType.simpleString()
    if type_name == "string":
        test = f"\"{name}\" IS NULL OR \"{name}\" IN ('NA', 'R')"
    elif type_name in ("double", "float"):
        test = f"\"{name}\" IS NULL OR isnan(\"{name}\")"
    else:
        test = f"\"{name}\" IS NULL"
    return (
        f"SELECT '{name}' AS \"column\", CAST(count(*) FILTER (WHERE {test}) AS DOUBLE) "
        f"/ nullif(count(*), 0) AS missing_fraction FROM race_results"
    )


RESULTS_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    _missing_sql(f) for f in RACING_SCHEMAS["race_results"].fields
)
