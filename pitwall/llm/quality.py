"""Quality scores from the statistics of a document.

A text is summed up in a few dozen numbers, such as shares of character classes,
word lengths and repetition. Random Fourier features turn them into an
approximate Gaussian kernel, on which ridge regression is linear: every task adds
up the normal equations of its rows, and only these sums, whose size does not
depend on the data, travel. Isotonic regression then turns the fitted values into
shares of good documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored
from pitwall.llm.text_rules import CLASSES, character_classes, common_words
from pitwall.llm.words import in_slices, split_words, utf8

THRESHOLD = 0.3
FEATURES = 200
KERNEL_WIDTH = 6.0
RIDGE = 1e-3
BINS = 400
STATISTICS = [
    *[f"share of {c}" for c in CLASSES], "words", "characters a word", "spread of word lengths", "long words",
    "distinct words", "words equal to the one before", "common words", "lines a word", "capitalised words", "words that end in a mark",
]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text. A text without words has zeros only."""
    data, offsets = utf8(texts)
    words = split_words(data, offsets, ignore_case=True)
    count = len(offsets) - 1
    spoken = np.flatnonzero(np.diff(words.first))
    out = np.zeros((count, len(STATISTICS)))
    if not len(spoken):
        return out
    starts, totals = words.first[spoken], np.diff(words.first)[spoken]
    per_text = lambda values: np.add.reduceat(values.astype(np.float64), starts)
    lengths = (words.ends - words.starts).astype(np.float64)
    mean = per_text(lengths) / totals
    again = np.zeros(len(lengths), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[starts] = False
    distinct = np.array([len(np.unique(words.hashes[a: a + n])) for a, n in zip(starts, totals)])
    head, tail = data[words.starts], data[words.ends - 1]
    marks = (tail < 128) & ~((tail >= 97) & (tail <= 122)) & ~((tail >= 65) & (tail <= 90))
    classes = character_classes(data, offsets)
    shares = classes / np.maximum(classes.sum(axis=1, keepdims=True), 1)
    columns = [
        np.log1p(totals), mean, np.sqrt(np.maximum(0, per_text(lengths**2) / totals - mean**2)), per_text(lengths > 12) / totals,
        # The share of distinct words falls with length by itself; its logarithm to the length's base hardly does.
        np.log1p(distinct) / np.log1p(totals), per_text(again) / totals, common_words(words)[spoken].sum(axis=1) / totals,
        classes[spoken, CLASSES.index("line ends")] / totals, per_text((head >= 65) & (head <= 90)) / totals, per_text(marks) / totals,
    ]
    out[spoken] = np.hstack([np.sqrt(shares[spoken]), np.array(columns).T])
    return out


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    #: Fitted values and the share of good documents at each; values between are interpolated.
    values: np.ndarray | None = None
    shares: np.ndarray | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.centre) / self.scale, -8, 8)
        return np.hstack([np.cos(scaled @ self.directions + self.phases), np.ones((len(rows), 1))])

    def fitted(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.fitted(rows), self.values, self.shares), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _normal_equations(model: QualityModel):
    """For ``mapInArrow``: one row for each row of the sums of products of all features and the label."""

    def add_up(batches):
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                features = model.features(_matrix(batch.column("statistics")))
                both = np.hstack([features, batch.column("label").to_numpy(zero_copy_only=False)[:, None]])
                total = total + features.T @ both
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], names=["place", "sums"])

    return add_up


def _add_rows(table: pa.Table) -> pa.Table:
    total = _matrix(table.column("sums").combine_chunks()).sum(axis=0)
    return pa.table({"place": table.column("place")[:1], "sums": pa.array([total])})


def isotonic(values: np.ndarray, good: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rising sequence closest to the shares ``good / counts``, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for g, n in zip(good, counts):
        pools.append([g, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat([g / n for g, n, _ in pools], [int(k) for *_, k in pools])


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store ``id_col`` and the ``statistics`` of every document."""

    def measure(texts: pa.Array) -> pa.Array:
        rows = statistics(texts)
        return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))

    return stored(docs.select(id_col, F.arrow_udf(in_slices(measure), "array<double>")(text_col).alias("statistics")), "quality-statistics")


def train(
    numbers: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", seed: int = 11
) -> QualityModel | None:
    """Fit on every labelled document of ``numbers`` (from ``measured``); None without labels."""
    usable = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("double").alias("label"))
    rows = numbers.join(usable, id_col).select("statistics", "label")
    each = range(len(STATISTICS))
    sums = rows.agg(F.count(F.lit(1)), *[F.avg(F.col("statistics")[k]) for k in each],
                    *[F.stddev_pop(F.col("statistics")[k]) for k in each]).first()
    if not sums[0]:
        return None
    random = np.random.default_rng(seed)
    size = len(STATISTICS)
    centre, spread = np.array(sums[1: size + 1], float), np.array(sums[size + 1:], float)
    model = QualityModel(centre, np.where(spread > 1e-9, spread, 1.0), random.normal(0, 1 / KERNEL_WIDTH, (size, FEATURES)),
                         random.uniform(0, 2 * np.pi, FEATURES))
    parts = rows.mapInArrow(_normal_equations(model), "place long, sums array<double>")
    total = parts.groupBy("place").applyInArrow(_add_rows, "place long, sums array<double>").orderBy("place").collect()
    equations = np.array([r["sums"] for r in total])
    left, right = equations[:, :-1], equations[:, -1]
    model.weights = np.linalg.solve(left + RIDGE * sums[0] * np.eye(len(left)), right)

    def fitted(statistics: pa.Array) -> pa.Array:
        return pa.array(np.round((model.fitted(_matrix(statistics)) + 1) * BINS / 3))

    steps = rows.groupBy(F.arrow_udf(fitted, "double")("statistics").alias("step")).agg(
        F.sum("label"), F.count(F.lit(1))).orderBy("step").collect()
    steps = np.array([tuple(r) for r in steps], float)
    model.values = steps[:, 0] * 3 / BINS - 1
    model.shares = isotonic(model.values, steps[:, 1], steps[:, 2])
    return model


def score_quality(numbers: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` (0 to 1, the share of good documents among similar ones) to ``measured`` documents.

    A null text counts as empty, and all empty texts score alike. Without a
    model every score is 0.5. Repeated rows score alike; an empty table stays empty.
    """
    if model is None:
        return numbers.withColumn("score", F.lit(0.5)).drop("statistics")

    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.scores(_matrix(statistics)), pa.float64())

    return numbers.withColumn("score", F.arrow_udf(score, "double")("statistics")).drop("statistics")
