"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.store import new_run_id, work_root
from pitwall.sources.tables import checked_broadcast

#: Stored tables up to this size may be sent to every executor; larger ones are joined by a shuffle.
#: Rows count as well as bytes: narrow rows take 2 to 5 bytes in a file, but 40 in the table that the driver builds to send.
MOST_BROADCAST_BYTES, MOST_BROADCAST_ROWS = 8 << 20, 500_000

#: Spark guesses the size of other tables from that of the files behind them, and does not foresee
#: that exploded rows, such as the bands of a sketch, are many times more.
MOST_AUTO_BROADCAST_BYTES = 1 << 20
_AUTO_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST = "spark.sql.adaptive.autoBroadcastJoinThreshold"

#: Rows that Spark hands to Python at a time. Texts can be long, and both sides hold a batch in memory.
MOST_BATCH_ROWS = 1000
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_broadcasts(spark: SparkSession) -> None:
    """Keep the tables that Spark sends to every executor of its own accord within ``MOST_AUTO_BROADCAST_BYTES``."""
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    # The adaptive limit follows the other one unless it is set.
    given = {_AUTO_BROADCAST: spark.conf.get(_AUTO_BROADCAST), _ADAPTIVE_BROADCAST: spark.conf.get(_ADAPTIVE_BROADCAST, None)}
    for name, limit in given.items():
        # A negative limit says that nothing is sent.
        if limit and not limit.startswith("-") and in_bytes(limit) > MOST_AUTO_BROADCAST_BYTES:
            spark.conf.set(name, str(MOST_AUTO_BROADCAST_BYTES))


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of texts, and keep the session's batches to Python within ``MOST_BATCH_ROWS``."""
    rows = int(spark.conf.get(_BATCH_ROWS))
    if not 0 < rows <= MOST_BATCH_ROWS:
        spark.conf.set(_BATCH_ROWS, str(MOST_BATCH_ROWS))
    return spark.read.parquet(path)


def shared_folder(spark, label: str) -> str:
    """A new folder for one output of this run, which every executor can reach."""
    return f"{work_root(spark)}/corpus/{label}/{new_run_id()}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and read it back, so later
    steps start from the stored rows, also after an executor was lost."""
    limit_broadcasts(df.sparkSession)
    path = shared_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_side(df: DataFrame, label: str) -> DataFrame:
    """Store the narrow side of a join with whole documents. While its files are
    small, the documents need not be shuffled for the join."""
    side = stored(df, label)
    # The files know how many rows they hold.
    return checked_broadcast(side, 0, MOST_BROADCAST_BYTES) if side.count() <= MOST_BROADCAST_ROWS else side
