"""Prepare a training corpus: filter, de-duplicate, mix and tokenize documents.

Each stage takes (spark, docs, folder) and returns the documents that go on to
the next one; the last returns their token ids. ``folder`` holds the tables
``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import exact_copies, jobs, mixing, near_copies, piece_codec, toxicity
from pitwall.llm.storage import read_texts, stored
from pitwall.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network accepts."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions of the target weights; some come twice."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Id, source and token ids of each document."""
    ids = piece_codec.encode_column(docs["text"], jobs.piece_model())
    return docs.select("doc_id", "source", ids.alias("piece_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, storing the outcome of each."""
    docs = read_texts(spark, table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
