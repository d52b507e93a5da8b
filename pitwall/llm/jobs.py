"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    byte_codec, exact_copies, hash_tree, language, mixing, near_copies, piece_codec, quality, resampling, text_rules, toxicity,
    training, url_rules, web_archive,
)
from pitwall.llm.storage import read_texts, shared_folder, stored
from pitwall.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_texts(spark, table_path(folder, name))


def piece_model(path: str | None = None) -> bytes:
    """The tokenizer model at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    return piece_codec.read_model(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from the ids."""
    coded = piece_codec.round_trip(_table(spark, folder, "documents").select("doc_id", "text"), piece_model())
    listed = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and report how each page is stored."""
    path = shared_folder(spark, "archive")
    web_archive.write_pages(_table(spark, folder, "pages"), path)
    records = stored(web_archive.read_records(spark, path, with_payload=False).drop("payload"), "archive-records")
    captures = web_archive.stored_payloads(web_archive.assemble_captures(records))
    page = lambda metadata: F.col(f"{metadata}.fields")["page-id"].cast("long")
    again = F.col("response.type") == "revisit"
    return captures.select(
        page("metadata").alias("page_id"), F.col("full.payload_bytes"), F.col("full.payload_digest"),
        F.col("response.type").alias("record_type"), F.when(again, page("full.metadata")).alias("refers_to"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), url_rules.rule_table(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model that learns on three quarters of them."""
    docs = _table(spark, folder, "documents").withColumn("held_out", training.held_out("doc_id", 4, 2))
    model = language.train(docs, ~F.col("held_out"))
    return language.predict(docs, model).select("doc_id", "held_out", "lang_pred", "score", "reliable")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the text rules for every document."""
    return text_rules.judge_texts(_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies.mark_copies(_table(spark, folder, "documents"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all documents."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources to target weights takes."""
    return mixing.document_use(mixing.mix_sources(_table(spark, folder, "documents")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a model that learns on four fifths of the labels."""
    numbers = quality.measured(_table(spark, folder, "documents"))
    held_out = training.held_out("doc_id", 5, 0)
    model = quality.train(numbers, _table(spark, folder, "labels").where(~held_out))
    scored = quality.score_quality(numbers, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel | None:
    """The network that learns on two thirds of the labels."""
    labels = _table(spark, folder, "labels").where(~training.held_out("doc_id", 3, 1))
    return toxicity.train(_table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    scored = _table(spark, folder, "documents").withColumn("score", toxicity.toxicity(F.col("text"), toxicity_model(spark, folder)))
    return scored.select("doc_id", training.held_out("doc_id", 3, 1).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def document_samples(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words")


def document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Byte-level token counts of all documents, with digests of their packed ids and of the text decoded from the ids.
    ``model`` is the model's file, by default the one in the folder that TOKENIZER_DIR names."""
    content = piece_codec.read_model(model or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL))
    coded = byte_codec.round_trip(_table(spark, folder, "documents").select("doc_id", "text"), content)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash tree over all documents by source, with each one's proof, and a trial:
    half of the documents lose their line ends, and the tree must tell which."""
    docs = _table(spark, folder, "documents")
    row = lambda text: hash_tree.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    tried = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    leaves = docs.select("doc_id", "source", row(F.col("text")).alias("leaf"), F.when(
        tried, row(F.replace("text", F.lit("\n"), F.lit("")))).alias("changed_leaf"))
    return hash_tree.manifest(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        F.col("changed_root").alias("folded_root"), (F.col("changed_root") == F.col("root")).alias("verified"))
