"""Strict reading of the racing tables.

``read_table`` reads one table by name, selects the declared columns by name
and refuses to guess: a missing declared column raises at once, and a stored
value that cannot take its declared type stops the job instead of turning
into NULL. ``RacingTables`` binds the nine tables of one archive folder and
memoises derived DataFrames, so a job that needs the labelled entries in
several places builds one plan for them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.csv_files import read_csv
from pitwall.sources.schemas import FIXED_SIZE_TABLES, RACING_SCHEMAS

# Widening conversions that can never lose a value.
_SAFE_WIDENING = {
    (T.IntegerType, T.LongType),
    (T.ShortType, T.LongType),
    (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ByteType, T.IntegerType),
    (T.FloatType, T.DoubleType),
    (T.IntegerType, T.DoubleType),
}

#: Stored bytes of a large table that a task receives on average when ``dealt`` shuffles it.
TASK_BYTES = 2 << 20


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column."""


def _strict_cast(column: str, source: T.DataType, target: T.DataType) -> Column:
    col = F.col(f"`{column}`")
    if source == target:
        return col
    if (type(source), type(target)) in _SAFE_WIDENING:
        return col.cast(target)
    converted = col.try_cast(target)
    message = F.concat(
        F.lit(f"value of {column} cannot be read as {target.simpleString()}: "),
        col.cast("string"),
    )
    return F.when(col.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(converted)


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, with strict casts."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise SchemaMismatch(f"{table}: declared columns missing from storage: {missing}")
    return df.select(
        *[
            _strict_cast(f.name, stored[f.name], f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read table ``name`` stored under ``root`` with its declared schema.

    Parquet files are read with their own footers and conformed by name. CSV
    files (with a header row) are read as text and cast by name, so the
    column order in the file does not matter and NULL, empty text and ``NA``
    stay apart in text columns.
    """
    return conform(stored_table(spark, root, name, fmt), schema or RACING_SCHEMAS[name], name)


def stored_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Table ``name`` as it is stored, before any column takes its declared type."""
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv(spark, path)
    raise ValueError(f"unsupported format {fmt!r}")


def files_signature(spark: SparkSession, path: str) -> str:
    """Names, sizes and change times of all files below ``path``; empty when it is absent."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return ""
    files, found = fs.listFiles(folder, True), []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath().getName()}:{file.getLen()}:{file.getModificationTime()}")
    return ",".join(sorted(found))


def stored_bytes(spark: SparkSession, df: DataFrame) -> int | None:
    """Total size of the files behind ``df``, from file metadata only; None
    when ``df`` is not a plain file scan."""
    files = df.inputFiles()
    if not files:
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in files:
        path = jvm.org.apache.hadoop.fs.Path(name)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle a file-backed table by ``keys``, to more tasks the larger its files
    are: the rows that one task sorts stay bounded as the table grows."""
    spark = df.sparkSession
    tasks = -(-(stored_bytes(spark, df) or 0) // TASK_BYTES)
    if tasks <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)


def checked_broadcast(df: DataFrame, max_rows: int, max_bytes: int = 8 << 20) -> DataFrame:
    """Broadcast ``df`` only when its size is proven to be within bounds.

    A file-backed table is measured by its stored bytes (file metadata, no
    Spark job); anything else by counting at most ``max_rows + 1`` rows.
    Larger inputs are returned unchanged, so the join falls back to a
    shuffle join chosen by Spark.
    """
    size = stored_bytes(df.sparkSession, df)
    if size is not None:
        small = size <= max_bytes
    else:
        small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


@lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Short hash of the library's source, so stored outputs of an older
    version of the code are never mistaken for current ones."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                path = os.path.join(folder, name)
                digest.update(os.path.relpath(path, root).encode())
                with open(path, "rb") as handle:
                    digest.update(handle.read())
    return digest.hexdigest()[:12]


class RacingTables:
    """The nine racing tables of one archive folder, read lazily.

    ``memo`` caches derived DataFrames by key, so shared intermediate plans
    (labelled entries, running finishes, encoders) are built once per
    instance.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._tables: dict[str, DataFrame] = {}
        self._memo: dict[Any, Any] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            df = read_table(self.spark, self.root, name, self.fmt)
            if name in FIXED_SIZE_TABLES:
                df = checked_broadcast(df, FIXED_SIZE_TABLES[name])
            self._tables[name] = df
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RACING_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def memo(self, key: Any, build: Callable[[], Any]) -> Any:
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def pin(self, key: Any, value: Any) -> Any:
        """Make ``value`` (typically a table read back from storage) the
        memoised result for ``key``, so later steps start from it."""
        self._memo[key] = value
        return value

    @property
    def store(self):
        """Stored tables and models of this archive, below ``spark.checkpoint.dir``."""
        from pitwall.sources.store import TableStore

        if "_store" not in self._memo:
            self._memo["_store"] = TableStore.under_checkpoint_dir(self.spark, "pitwall", self.fingerprint)
        return self._memo["_store"]

    def converted_columns(self, name: str) -> list[str]:
        """Columns of a table that are stored with another type than the declared one."""
        stored = dict(stored_table(self.spark, self.root, name, self.fmt).dtypes)
        return [f.name for f in RACING_SCHEMAS[name].fields if stored.get(f.name) != f.dataType.simpleString()]

    @property
    def fingerprint(self) -> str:
        """Short id of the source files and the library version, used to name
        stored outputs. Outputs made before a file was added or changed are
        therefore never reused, and a stopped run resumes only on equal files."""
        if "_fingerprint" not in self._memo:
            files = [files_signature(self.spark, table_path(self.root, n, self.fmt)) for n in sorted(RACING_SCHEMAS)]
            key = "|".join([self.root, self.fmt, code_fingerprint(), *files])
            self._memo["_fingerprint"] = hashlib.sha1(key.encode()).hexdigest()[:12]
        return self._memo["_fingerprint"]


def as_tables(spark_or_tables: SparkSession | RacingTables, data_dir: str | None, fmt: str = "parquet") -> RacingTables:
    if isinstance(spark_or_tables, RacingTables):
        return spark_or_tables
    if data_dir is None:
        raise ValueError("data_dir is required when a SparkSession is given")
    return RacingTables(spark_or_tables, data_dir, fmt)
