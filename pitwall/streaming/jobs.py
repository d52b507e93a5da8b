"""Structured Streaming versions of the incremental racing jobs.

Each job reads appended Parquet files of one raw table as a stream,
removes exact repeats with streaming de-duplication (the state is kept in
the checkpoint, so a repeat arriving much later is still recognised), and
writes to a sink that is exactly-once across restarts:

* labelled results go to a Parquet file sink (append mode);
* per-car aggregates go to the changelog sink of ``changelog.py``;
* running finishes go to the bucketed table of ``plans/incremental.py``, since a
  late result changes rows that were written long before.

No watermark is set: late rows must never be dropped, so de-duplication
state grows with the number of distinct keys. Use the RocksDB state store
(see ``pitwall.session``) so that state lives off-heap and on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.entries import FINISHED_STATUS
from pitwall.plans.incremental import OUTPUT_COLUMNS, EntryState
from pitwall.sources.schemas import FIXED_SIZE_TABLES, RACING_SCHEMAS
from pitwall.sources.tables import checked_broadcast
from pitwall.streaming.changelog import current_state, write_changes


def read_stream(spark: SparkSession, table: str, source: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files appended below ``source`` with ``table``'s schema."""
    return (
        spark.readStream.schema(RACING_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )


def _run(writer, available_now: bool, processing_time: str | None):
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def stream_labelled_results(
    spark: SparkSession,
    source: str,
    races: DataFrame,
    status_codes: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep ``sink`` holding one labelled row per distinct resultId of a known race.

    With ``available_now`` the stream processes every file present and the
    sink's content is returned; otherwise the running query is started and
    the sink can be read at any time.
    """
    results = read_stream(spark, "race_results", source, files_per_batch).dropDuplicates(["resultId"])
    status = checked_broadcast(status_codes.select("statusId", "status"), FIXED_SIZE_TABLES["status_codes"])
    labelled = (
        results.join(races.select("raceId"), "raceId", "left_semi")
        .join(status, "statusId", "left")
        .select(
            "resultId", "raceId", "driverId", "statusId",
            F.coalesce(F.col("status") == F.lit(FINISHED_STATUS), F.lit(False)).cast("int").alias("label"),
        )
    )
    writer = labelled.writeStream.format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    _run(writer, available_now, processing_time)
    return spark.read.parquet(sink)


def stream_pit_totals(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Maintain distinct stops and total stop time per race and driver."""
    stops = read_stream(spark, "pit_stops", source, files_per_batch).dropDuplicates(["raceId", "driverId", "stop"])
    totals = stops.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("N_stop"), F.sum("milliseconds").alias("total_ms")
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(write_changes(sink)).option(
        "checkpointLocation", checkpoint
    )
    _run(writer, available_now, processing_time)
    return current_state(spark, sink, ["raceId", "driverId"], ["N_stop", "total_ms"])


def stream_lap_progress(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Follow each car: distinct laps, last lap, and time over timed laps.

    The state has one row per car, with the laps seen so far, instead of one row per lap."""
    seen = read_stream(spark, "lap_times", source, files_per_batch).groupBy("raceId", "driverId").agg(
        F.collect_set(F.struct("lap", "milliseconds")).alias("_laps"))
    times = F.filter("_laps.milliseconds", lambda ms: ms.isNotNull())
    progress = seen.select(
        "raceId", "driverId",
        F.size(F.array_distinct("_laps.lap")).cast("bigint").alias("laps"),
        F.array_max("_laps.lap").alias("last_lap"),
        F.when(F.size(times) > 0, F.aggregate(times, F.lit(0).cast("bigint"), lambda total, ms: total + ms)).alias("total_ms"),
        F.size(times).cast("bigint").alias("timed_laps"),
    )
    writer = progress.writeStream.outputMode("update").foreachBatch(write_changes(sink)).option(
        "checkpointLocation", checkpoint
    )
    _run(writer, available_now, processing_time)
    return current_state(
        spark, sink, ["raceId", "driverId"], ["laps", "last_lap", "total_ms", "timed_laps"]
    )


def stream_running_finishes(
    spark: SparkSession,
    source: str,
    races: DataFrame,
    status_codes: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    files_per_batch: int = 1,
) -> DataFrame:
    """Keep every driver's running count of finishes current.

    A result may arrive long after those of later races: the stored rows of its
    driver are then counted anew, and those of other drivers stay as they are. A
    batch that was stored before a stop is not applied again."""
    state = EntryState(spark, sink, races, status_codes)

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch_id, batch)

    writer = read_stream(spark, "race_results", source, files_per_batch).writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint)
    _run(writer, available_now, processing_time)
    return state.current().select(*OUTPUT_COLUMNS)
