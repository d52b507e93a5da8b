"""Draw documents that resemble a target text collection, by importance weights.

Both collections are summed up as counts of hashed features (runs of words). A
feature's gain says how much more often its bucket occurs in the target; the
weight of a document is the mean gain of its features. Noise that follows from the
document's id turns the highest weights into a draw without replacement.

Texts are cut into lines. Equal lines are brought together first, so the features
of a line are counted once and multiplied by its occurrences, however many
documents share it. Runs that reach over the end of a line are counted on their own.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.ranking import numbered
from pitwall.llm.storage import stored
from pitwall.llm.words import slices

#: Letters, digits and all characters beyond ASCII, in lower-case UTF-8.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class Sampling:
    """What is drawn: ``percent`` of the documents with at least ``least_words`` words.
    Features are runs of up to ``longest_run`` words, dealt to ``buckets``; ``seed`` sets the noise."""

    percent: int = 10
    least_words: int = 20
    longest_run: int = 1
    buckets: int = 10_000
    seed: int = 2024


def run_hashes(words: list[bytes], longest: int, ends: list[int] | None = None) -> list[int]:
    """Checksums of the runs of up to ``longest`` words, joined by spaces.
    With ``ends``, positions at which lines end, only of the runs that reach over one."""
    inside = ends is None
    hashes = list(map(crc32, words)) if inside else []
    values = hashes if inside else list(map(crc32, words))
    spaced = [b" " + w for w in words] if longest > 1 else []
    for length in range(2, min(longest, len(words)) + 1):
        values = [crc32(last, value) for value, last in zip(values, spaced[length - 1:])]
        if inside:
            hashes = hashes + values
        else:
            starts = {k for end in ends for k in range(max(0, end - length + 1), min(end, len(values)))}
            hashes.extend(values[k] for k in sorted(starts))
    return hashes


def hashed_lines(lines: pa.Array, sampling: Sampling) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features of some lines, end to end, and each line's number of features and of words."""
    found = [_WORD.findall((line or b"").lower()) for line in lines.cast(pa.binary()).to_pylist()]
    hashes = [run_hashes(words, sampling.longest_run) for words in found]
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    flat = np.fromiter((h for own in hashes for h in own), np.int64, int(sizes.sum()))
    return flat % sampling.buckets, sizes, np.fromiter(map(len, found), np.int64, len(found))


def hashed_joints(texts: pa.Array, sampling: Sampling) -> tuple[np.ndarray, np.ndarray]:
    """The same for the features of each text that reach over the end of a line."""
    hashes = []
    for text in texts.cast(pa.binary()).to_pylist() if sampling.longest_run > 1 else [None] * len(texts):
        found = [_WORD.findall(line) for line in (text or b"").lower().split(b"\n")]
        words = [w for own in found for w in own]
        ends = np.cumsum([len(own) for own in found])
        hashes.append(run_hashes(words, sampling.longest_run, sorted({int(e) for e in ends if 0 < e < len(words)})))
    sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
    return np.fromiter((h for own in hashes for h in own), np.int64, int(sizes.sum())) % sampling.buckets, sizes


def bucket_counts(docs: DataFrame, text_col: str, sampling: Sampling) -> np.ndarray:
    """How many features of all texts fall into each bucket. Only these counts reach the driver."""

    def of_lines(batches):
        counts = np.zeros(sampling.buckets, np.int64)
        for batch in (b.slice(*part) for b in batches for part in slices(b.column("line"))):
            buckets, sizes, _ = hashed_lines(batch.column("line"), sampling)
            np.add.at(counts, buckets, np.repeat(batch.column("n").to_numpy(), sizes))
        yield counted(counts)

    def of_joints(batches):
        counts = np.zeros(sampling.buckets, np.int64)
        for batch in (b.slice(*part) for b in batches for part in slices(b.column("text"))):
            counts += np.bincount(hashed_joints(batch.column("text"), sampling)[0], minlength=sampling.buckets)
        yield counted(counts)

    def counted(counts):
        used = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["bucket", "n"])

    texts = docs.select(F.col(text_col).alias("text"))
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    counts = lines.mapInArrow(of_lines, "bucket int, n long")
    if sampling.longest_run > 1:
        counts = counts.unionByName(texts.mapInArrow(of_joints, "bucket int, n long"))
    table = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(sampling.buckets, np.int64)
    total[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more often a bucket occurs in the target, each count raised by one."""
    of_corpus, of_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray, sampling: Sampling):
    def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        ends = np.cumsum(sizes)
        total = np.concatenate([[0], np.cumsum(values)])
        return total[ends] - total[ends - sizes]

    def weigh(batches):
        for batch in (b.slice(*part) for b in batches for part in slices(b.column("text"))):
            texts = pc.fill_null(batch.column("text"), "")
            lines = pc.split_pattern(texts, "\n")
            distinct = lines.flatten().dictionary_encode()
            buckets, features, words = hashed_lines(distinct.dictionary, sampling)
            line_gains = sums(gains[buckets], features)
            own, per_text = distinct.indices.to_numpy(), pc.list_value_length(lines).to_numpy()
            joints, n_joints = hashed_joints(texts, sampling)
            n_features = sums(features[own], per_text) + n_joints
            gain = sums(line_gains[own], per_text) + sums(gains[joints], n_joints)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(n_features), pa.array(sums(words[own], per_text)),
                pa.array(gain // np.maximum(n_features, 1))], names=["id", "n_features", "n_words", "weight"])

    return weigh


def resample(
    docs: DataFrame, target: DataFrame, sampling: Sampling = Sampling(), id_col: str = "doc_id", text_col: str = "text",
    target_col: str = "text",
) -> DataFrame:
    """One row per document: ``id_col``, ``n_features``, ``n_words``, ``weight``, ``score`` and ``rank``.

    ``weight`` is the mean gain of the features, rounded down (0 without features), and
    ``score`` the weight with noise. The highest scores among documents with enough words
    are drawn and get a rank from 1 on; it is null for all others. Of equal scores the smaller
    id comes first. Null texts have no features. Ids must be integers; a null id has no score
    and is never drawn, and rows that repeat an id count as documents of their own. An empty
    table gives an empty result, and an empty target makes all buckets equally likely there.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, sampling), bucket_counts(target, target_col, sampling))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    weighed = texts.mapInArrow(_weigh(gains, sampling), "id long, n_features long, n_words long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{sampling.seed}:"), F.col("id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise).withColumn(
        "enough", (F.col("n_words") >= sampling.least_words) & F.col("id").isNotNull()), "resampling-scores")
    drawn = scored.where("enough").count() * sampling.percent // 100
    placed = numbered(scored, [F.desc("enough"), F.desc("score"), F.asc("id")], "resampling-order")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return placed.select(F.col("id").alias(id_col), "n_features", "n_words", "weight", "score", rank.alias("rank"))
