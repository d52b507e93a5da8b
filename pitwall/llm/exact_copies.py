"""Exact de-duplication of texts, as DataFrame operations only.

Rows are grouped by a 128-bit hash of the text together with the text's own
bytes. The hash spreads the work evenly; the bytes keep two texts apart that
share a hash. Each task first reduces the copies it holds to one row, so a
text with millions of copies costs no more than one with a few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored_side

SPACES = r"[\x20\x09-\x0D]+"


def normal_text(text: Column) -> Column:
    """``text`` with each run of white space as one space; null counts as empty."""
    return F.coalesce(F.regexp_replace(text, SPACES, " "), F.lit(""))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash=F.md5) -> DataFrame:
    """One row per document with the group of equal texts that it belongs to.

    Returns ``id_col``, ``keep_id`` (smallest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``. Null and empty texts are equal to each other.
    A repeated row counts as a further copy and is kept only if its id is the
    smallest; rows whose id is null are kept only if no copy has an id. Other
    columns of ``docs`` are ignored, whatever their names. An empty table gives
    an empty result. ``content_hash`` may be any function of a binary column;
    the result does not depend on it.
    """
    text = normal_text(F.col(text_col)).cast("binary")
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text")).withColumns(
        {"_hash": content_hash("_text"), "_sha": F.sha2("_text", 256)}
    )
    groups = (
        rows.groupBy("_hash", "_text").agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("_text", 256).alias("_sha"), "keep_id", "group_size")
    )
    return rows.select("_id", "_sha").join(groups, "_sha").select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("_sha").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose text repeats that of a smaller id.
    Equal rows with the same id stay together."""
    copies = mark_copies(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("_copy")).distinct()
    return docs.join(stored_side(copies, "exact-copies"), F.col(id_col).eqNullSafe(F.col("_copy")), "left_anti")
