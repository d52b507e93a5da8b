"""How strong is the driver, and how strong the car?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.effects import two_way_effects
from pitwall.plans.base import racing_job
from pitwall.plans.entries import distinct_results
from pitwall.sources.tables import RacingTables

#: Weight of the squared effects. It draws drivers and teams with few results towards the average.
EFFECT_PENALTY = 10.0


def race_scores(tables: RacingTables) -> DataFrame:
    """Share of the other results of its race that each result beats, for races with several results."""
    race = Window.partitionBy("raceId")
    behind = F.rank().over(race.orderBy(F.desc("positionOrder"))) - 1
    field = F.count(F.lit(1)).over(race)
    return distinct_results(tables).select(
        "driverId", "constructorId", behind.alias("_behind"), field.alias("_field")
    ).where("_field > 1").select("driverId", "constructorId", (F.col("_behind") / (F.col("_field") - 1)).alias("score"))


@racing_job
def driver_team_strength(tables: RacingTables, penalty: float = EFFECT_PENALTY) -> DataFrame:
    """Strength of every driver and team: the share of the field that each beats with
    an average partner. Both are estimated together, so a good car does not pass for
    a good driver. Ids missing from the drivers or teams tables are included."""

    def build() -> DataFrame:
        pairs = race_scores(tables).groupBy("driverId", "constructorId").agg(
            F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"))
        pairs = tables.store.write(pairs, "strength_pairs", final=True)
        mean = pairs.agg(F.sum("score") / F.sum("n")).first()[0] or 0.0
        drivers, teams = two_way_effects(
            pairs.select(F.col("driverId").alias("first"), F.col("constructorId").alias("second"), "n",
                         (F.col("score") - mean * F.col("n")).alias("total")),
            penalty, lambda table, step: tables.store.write(table, f"strength_step_{step}", final=True))

        def side(kind: str, key: str, effects: DataFrame, column: str) -> DataFrame:
            results = pairs.groupBy(F.col(key).alias("id")).agg(F.sum("n").alias("results"))
            return results.join(effects.withColumnRenamed(column, "id"), "id").select(
                F.lit(kind).alias("kind"), "id", "results", (F.col("effect") + mean).alias("strength"))

        return side("driver", "driverId", drivers, "first").unionByName(side("team", "constructorId", teams, "second"))

    return tables.memo(("driver_team_strength", penalty), build)
