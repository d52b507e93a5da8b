"""Keep labelled results and running finishes current as result batches arrive.

The stored table holds one row per distinct resultId of a known race with
its label, race date and ``acc_finished`` (finishes in strictly earlier
races). A batch may hold new results, copies of known ones, or late results
for old races. Merging a batch:

1. drops rows whose resultId is already stored (known keys are kept) and
   results of unknown races;
2. finds the drivers the new rows touch;
3. recomputes ``acc_finished`` for those drivers only, later races included,
   with the same skew-safe blocked running sum as the batch job;
4. rewrites only the driver buckets (a hash of driverId) those drivers
   fall in, as the version of that batch (``batch=<k>/v=<run id>``),
   committed by Spark's ``_SUCCESS`` marker. Untouched buckets stay where an
   earlier batch wrote them, and nothing written earlier is deleted: a
   half-written attempt of a stopped run is simply never read.

The table as of a batch is, per bucket, the copy written by the latest
committed batch. A batch whose version is committed is never applied again,
so a restart resumes at the first uncommitted batch, and replaying rows
changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.running import blocked_running_sum
from pitwall.plans.entries import FINISHED_STATUS
from pitwall.sources.schemas import FIXED_SIZE_TABLES
from pitwall.sources.store import committed_versions, list_children, new_run_id
from pitwall.sources.tables import checked_broadcast

STATE_COLUMNS = ["driverId", "raceId", "resultId", "label", "date", "acc_finished"]
OUTPUT_COLUMNS = ["driverId", "raceId", "resultId", "label", "acc_finished"]
_STATE_SCHEMA = "driverId bigint, raceId bigint, resultId bigint, label int, date date, acc_finished bigint"
DEFAULT_BUCKETS = 64


class EntryState:
    """Bucketed, versioned stored table of labelled results with running finishes."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        races: DataFrame,
        status_codes: DataFrame,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.races = races.select("raceId", "date")
        self.status = checked_broadcast(
            status_codes.select("statusId", "status"), FIXED_SIZE_TABLES["status_codes"]
        )
        self.buckets = buckets
        self.run_id = new_run_id()

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("driverId"), F.lit(self.buckets)).cast("int")

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def _committed_paths(self) -> dict[int, str]:
        """Batch id -> folder of its committed version."""
        out = {}
        for name in list_children(self.spark, self.root):
            if name.startswith("batch="):
                batch_id = int(name.split("=", 1)[1])
                versions = committed_versions(self.spark, self._batch_path(batch_id))
                if versions:
                    out[batch_id] = versions[-1]
        return out

    def committed(self) -> list[int]:
        return sorted(self._committed_paths())

    def _bucket_paths(self, upto: int | None = None, before: int | None = None) -> list[str]:
        latest: dict[str, str] = {}
        for batch_id, version in sorted(self._committed_paths().items()):
            if (upto is not None and batch_id > upto) or (before is not None and batch_id >= before):
                continue
            for name in list_children(self.spark, version):
                if name.startswith("bucket="):
                    latest[name] = f"{version}/{name}"
        return list(latest.values())

    def current(self, upto: int | None = None, before: int | None = None) -> DataFrame:
        """The table as of the latest committed batch (bounded by ``upto`` or ``before``)."""
        paths = self._bucket_paths(upto=upto, before=before)
        if not paths:
            return self.spark.createDataFrame([], _STATE_SCHEMA)
        return self.spark.read.schema(_STATE_SCHEMA).parquet(*paths)

    def apply(self, batch_id: int, batch: DataFrame) -> DataFrame:
        """Merge one batch of raw result rows; a committed batch is skipped."""
        if batch_id in self.committed():
            return self.current(upto=batch_id)
        previous = self.current(before=batch_id).withColumn("bucket", self._bucket())
        fresh = (
            batch.select("resultId", "raceId", "driverId", "statusId")
            .dropDuplicates(["resultId"])
            .join(previous.select("resultId"), "resultId", "left_anti")
            .join(self.races, "raceId", "inner")
            .join(self.status, "statusId", "left")
            .select(
                "driverId", "raceId", "resultId",
                F.coalesce(F.col("status") == F.lit(FINISHED_STATUS), F.lit(False)).cast("int").alias("label"),
                "date",
            )
            .withColumn("bucket", self._bucket())
        )
        touched = fresh.select("driverId").distinct()
        # At most ``buckets`` rows: a bounded broadcast.
        touched_buckets = F.broadcast(fresh.select("bucket").distinct())
        rewritten = previous.join(touched_buckets, "bucket", "left_semi")
        kept = rewritten.join(touched, "driverId", "left_anti")
        history = rewritten.join(touched, "driverId", "left_semi").drop("acc_finished").unionByName(fresh)
        recomputed = blocked_running_sum(
            history.withColumn("_block", F.col("date")),
            ["driverId"], "_block", "raceId", "label", "acc_finished", inclusive=False,
        ).drop("_block")
        merged = kept.select(*STATE_COLUMNS, "bucket").unionByName(recomputed.select(*STATE_COLUMNS, "bucket"))
        # A fresh folder of this run; earlier attempts are left untouched.
        target = f"{self._batch_path(batch_id)}/v={self.run_id}"
        merged.write.mode("overwrite").partitionBy("bucket").parquet(target)
        return self.current(upto=batch_id)


def merge_result_batches(
    spark: SparkSession,
    root: str,
    races: DataFrame,
    status_codes: DataFrame,
    batches: Iterable[tuple[int, DataFrame]],
) -> DataFrame:
    """Apply ``(batch_id, rows)`` batches in order; return the stored table."""
    state = EntryState(spark, root, races, status_codes)
    latest = None
    for batch_id, rows in batches:
        latest = state.apply(batch_id, rows)
    out = latest if latest is not None else state.current()
    return out.select(*OUTPUT_COLUMNS)
