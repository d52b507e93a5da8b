"""CSV folders that lose nothing.

A NULL is a field without any character, an empty text is a pair of quotes, and
``NA`` is a text like any other. Quotes inside a value are doubled; commas, line
breaks and spaces around a value stay as they are. A file is read by one task,
since a line break need not end a row, so large tables should come in many files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_FORM = {
    "header": True, "encoding": "UTF-8", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, named by the header. Files of one folder must have the
    same header; a row with too few or too many values fails the job."""
    # Spark takes this text for a NULL. No value can be equal to it, as it is new for each table read.
    absent = f"null-{uuid.uuid4().hex}"
    return spark.read.options(
        **_FORM, multiLine=True, inferSchema=False, enforceSchema=False, mode="FAILFAST", nullValue=absent, emptyValue="",
    ).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder in the form that ``read_csv`` reads. A table of a single
    column is refused, as a row with a NULL would be an empty line, which readers skip."""
    if len(df.columns) < 2:
        raise ValueError("a CSV table needs at least two columns")
    df.write.options(**_FORM, nullValue="", emptyValue='""').csv(path)
