"""Labelled samples and splits for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored_side


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row is kept from learning, by the checksum of its id as text. A null id is not."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def bounded_sample(labels: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows of ``labels`` at the most, chosen by a hash of their ids; all rows if there are fewer."""
    share = min(1.0, most / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000)) < int(share * 1_000_000))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text`` and ``label`` of all labelled documents."""
    usable = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    chosen = stored_side(usable.select(id_col, F.col(label_col).alias("_label")), "labels")
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text")).where("text is not null")
    return texts.join(chosen, id_col).select(F.col(id_col).alias("id"), "text", F.col("_label").alias("label"))
