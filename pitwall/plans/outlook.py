"""What to expect of the scheduled races: who takes part, who finishes, and how often they stop."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import age_in_years
from pitwall.operators.encoding import OneHotFeatures
from pitwall.operators.models import class_indices
from pitwall.operators.networks import class_chances, part_moments, regression_on, train_networks
from pitwall.plans.base import racing_job
from pitwall.plans.datasets import FINISH_BLOCKS, FINISH_NUMERIC, stored_finish_tables
from pitwall.plans.entries import career_totals, distinct_results, driver_details
from pitwall.plans.features import UNKNOWN_NATIONALITY, pit_features
from pitwall.sources.schemas import CHAMPIONSHIP_RACES
from pitwall.sources.tables import RacingTables, read_table

WEIGHT_PENALTY = 0.001


def expected_entries(tables: RacingTables) -> DataFrame:
    """Every scheduled race with the drivers of the same championship's latest race, and
    the features that the models use. Drivers without a readable birth date are left out."""
    championship = read_table(tables.spark, tables.root, "championship_races", tables.fmt, CHAMPIONSHIP_RACES)
    run = distinct_results(tables).select("raceId", F.lit(True).alias("_run")).distinct()
    races = tables.races.select("raceId", "circuitId", "year", "round", "date").join(championship, "raceId").join(run, "raceId", "left")
    done, open_races = races.where("_run"), races.where("_run is null").drop("_run")
    # One row for each championship: its latest race with results. The last day of any race with results bounds what is scheduled.
    latest = done.groupBy("championshipId").agg(F.max(F.struct("date", "raceId"))["raceId"].alias("raceId"))
    last_day = tables.races.join(run, "raceId", "left_semi").agg(F.max("date")).scalar()
    field = distinct_results(tables).join(latest, "raceId").select("championshipId", "driverId").distinct()
    entries = open_races.where(F.col("date") > last_day).join(field, "championshipId")
    # No race with results is later than a scheduled one, so all finishes count.
    return entries.join(career_totals(tables), "driverId").join(
        driver_details(tables).where(F.col("dob_date").isNotNull()), "driverId"
    ).select("raceId", "driverId", "circuitId", "year", "round", "acc_finished", age_in_years("dob_date", "date").alias("age"),
             F.coalesce("nationality", F.lit(UNKNOWN_NATIONALITY)).alias("nationality"))


def forecast_classes(train: DataFrame, target: str, rows: DataFrame, penalty: float) -> tuple[DataFrame, list[int]]:
    """``rows`` with ``chances``, the probability of each value of ``target`` that ``train`` holds, and these values.

    The model is a logistic regression on the features of the finish model. Circuits and
    nationalities that ``train`` lacks have no influence."""
    classes = class_indices(train, target)
    encoder = OneHotFeatures(FINISH_NUMERIC, FINISH_BLOCKS).fit(train)
    labels = F.create_map(*[F.lit(x) for k, c in enumerate(classes) for x in (c, k)])
    known = encoder.transform_array(train, "inputs").select(
        F.lit(0).alias("part"), "inputs", labels[F.col(target).cast("int")].alias("label")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = regression_on([0], part_moments(known), penalty, len(classes))
        train_networks(known, [model])
    finally:
        known.unpersist()
    ahead = encoder.transform_array(rows, "inputs").select("raceId", "driverId", F.lit(0).alias("part"), "inputs")
    return class_chances(ahead, {0: model}).drop("part"), classes


@racing_job
def upcoming_race_outlook(tables: RacingTables, penalty: float = WEIGHT_PENALTY) -> DataFrame:
    """For every scheduled race and each driver expected to take part: the chance
    of finishing, and the most probable number of pit stops with its probability."""

    def build() -> DataFrame:
        entries = tables.store.write(expected_entries(tables), "expected_entries", final=True)
        finish, labels = forecast_classes(stored_finish_tables(tables), "label", entries, penalty)
        stops, counts = forecast_classes(
            tables.store.write(pit_features(tables, recorded_only=True), "recorded_pit_features", final=True), "N_stop", entries, penalty)
        key = ["raceId", "driverId"]
        finishes = F.element_at("chances", labels.index(1) + 1) if 1 in labels else F.lit(0.0)
        best = F.array_max("chances")
        stop = F.element_at(F.array(*[F.lit(c).cast("long") for c in counts]), F.array_position("chances", best).cast("int"))
        return entries.select(*key, "acc_finished", "age").join(finish.select(*key, finishes.alias("finish_probability")), key).join(
            stops.select(*key, stop.alias("stops"), best.alias("stops_probability")), key)

    return tables.memo(("race_outlook", penalty), build)
