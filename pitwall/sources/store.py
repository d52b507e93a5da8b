"""Stored tables and models that let long jobs resume after a stop.

Outputs go below the shared folder the cluster names in
``spark.checkpoint.dir``. Every write goes to a new version folder
``<name>/v=<run id>``; nothing written earlier is ever deleted. A version
counts once it is committed - a table when Spark's writer has left its
``_SUCCESS`` marker, a model when the store has written its own marker after
the save finished - and readers take the newest committed version, which
replaces the earlier ones. A job that stops half-way therefore never reads a
partial output: it rebuilds it, and every stored output after it, so old and
new rows never mix.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MODEL_MARKER = "_COMMITTED"


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored outputs.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set;
    otherwise a folder below the SQL warehouse, which is shared storage on a
    cluster. Stored outputs must live where every executor and a restarted
    driver can reach them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        # setCheckpointDir adds a per-application sub-folder; keep outputs
        # beside it so a restarted application finds them again.
        return current.rstrip("/").rsplit("/", 1)[0]
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        return warehouse.rstrip("/") + "/pitwall-store"
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder for stored outputs"
    )


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it is absent)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def new_run_id() -> str:
    """Time-ordered unique id of one run, used to name version folders."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, base: str, marker: str = "_SUCCESS") -> list[str]:
    """Paths of the committed ``v=<run id>`` folders below ``base``, oldest first."""
    names = sorted(n for n in list_children(spark, base) if n.startswith("v="))
    return [f"{base}/{n}" for n in names if path_exists(spark, f"{base}/{n}/{marker}")]


def write_marker(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    stream = fs.create(hpath, True)
    stream.close()


def store_bucketed(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Store ``df`` partitioned by ``keys`` and read it back.

    Spark knows how the rows are laid out, so windows, groupings and joins on
    ``keys`` read them in place: the rows are shuffled once, while they are
    written. Bucket layouts are kept in the session's catalog; the entry is
    only needed to read the table and is taken out again, the files stay.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    run = new_run_id()
    name = f"pitwall_{run.replace('-', '_')}"
    # One task per bucket, so each bucket is one file.
    writer = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
    writer.option("path", f"{work_root(spark)}/{label}/v={run}").saveAsTable(name)
    table = spark.table(name)
    table.schema  # resolves the table before its entry goes
    spark.sql(f"DROP TABLE {name}")
    return table


class TableStore:
    """Named Parquet tables and MLlib models below one folder, versioned.

    ``table(name, build)`` returns the newest committed version when one
    exists and nothing before it was rebuilt in this run; otherwise it
    builds, writes a new version and reads it back. Reading back cuts the
    lineage, so later stages start from storage rather than recomputing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = new_run_id()
        self.rebuilt = False

    @classmethod
    def under_checkpoint_dir(cls, spark: SparkSession, *parts: str) -> "TableStore":
        return cls(spark, "/".join([work_root(spark), *parts]))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _new_version(self, name: str) -> str:
        # The folder of this run: only this run ever writes (or replaces) it.
        return f"{self.path(name)}/v={self.run_id}"

    def latest(self, name: str, marker: str = "_SUCCESS") -> str | None:
        versions = committed_versions(self.spark, self.path(name), marker)
        return versions[-1] if versions else None

    def is_committed(self, name: str) -> bool:
        return self.latest(name) is not None

    def write(
        self, df: DataFrame, name: str, partition_by: list[str] | None = None, final: bool = False
    ) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and read it back.

        A ``final`` output (a report or forecast that no later stage reads)
        does not force later stages to rebuild.
        """
        path = self._new_version(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if not final:
            self.rebuilt = True
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {name} below {self.root}")
        return self.spark.read.parquet(path)

    def read_latest_per_key(self, name: str, keys: list[str]) -> DataFrame:
        """Rows of every committed version, keeping for each key the rows of
        the newest version that holds it."""
        versions = committed_versions(self.spark, self.path(name))
        if not versions:
            raise FileNotFoundError(f"no committed version of {name} below {self.root}")
        rows = self.spark.read.option("basePath", self.path(name)).parquet(*versions)
        newest = rows.groupBy(*keys).agg(F.max("v").alias("_newest"))
        return rows.join(newest, keys).where(F.col("v") == F.col("_newest")).drop("v", "_newest")

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        if not self.rebuilt and self.is_committed(name):
            return self.read(name)
        return self.write(build(), name, partition_by)

    def has_model(self, name: str) -> bool:
        return self.latest(name, _MODEL_MARKER) is not None

    def load_model(self, name: str, loader):
        """Load the newest committed model; ``loader`` is its model class."""
        return loader.load(self.latest(name, _MODEL_MARKER))

    def save_model(self, model, name: str):
        """Save ``model`` as a new version, then mark it committed."""
        path = self._new_version(name)
        model.write().overwrite().save(path)
        write_marker(self.spark, f"{path}/{_MODEL_MARKER}")
        self.rebuilt = True
        return model

    def model(self, name: str, fit: Callable[[], object], loader) -> object:
        """Return a stored model, or fit, save and commit a new one."""
        if not self.rebuilt and self.has_model(name):
            return self.load_model(name, loader)
        return self.save_model(fit(), name)
