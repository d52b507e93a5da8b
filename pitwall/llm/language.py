"""Language identification with hashed subword embeddings.

A text is the average of the embeddings of its runs of four bytes, and a linear
softmax turns the average into a share for each language. Embeddings and softmax
are trained together by stochastic gradient descent. A part of the sample stays
out of the training; on it, the scores are calibrated to mean what they say, and
the score below which a prediction should be rejected is chosen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.training import bounded_sample
from pitwall.llm.words import in_slices, utf8

#: Bound on the labelled documents that a model is fitted on.
MOST_TRAINING_DOCUMENTS = 4000
RUN = 4
BUCKETS = 4096
DIMENSIONS = 16
EPOCHS = 30
BATCH = 32
#: Share of right answers asked of the predictions that are not rejected.
RELIABLE = 0.99

_BLOCK_BYTES = 1 << 20
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _runs(data: np.ndarray, offsets: np.ndarray):
    """For each block of bytes: the bucket of the run at each position, the index
    of the texts in it and where each begins. Runs that leave their text get the last bucket."""
    for low in range(0, len(data), _BLOCK_BYTES):
        high = min(low + _BLOCK_BYTES, len(data))
        part = _LOWER[data[low: high + RUN - 1]]
        count = high - low
        code = np.zeros(count, dtype=np.uint32)
        for k in range(RUN):
            piece = part[k: k + count]
            code[: len(piece)] += piece << np.uint32(8 * k)
        bucket = ((code * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
        ends = offsets[1:]
        for k in range(1, RUN):
            last = ends - k - low
            bucket[last[(last >= 0) & (last < count) & (ends - k >= offsets[:-1])]] = BUCKETS
        first, last = np.searchsorted(offsets, low, "right") - 1, np.searchsorted(offsets, high, "left")
        texts = np.arange(first, last)[np.diff(offsets[first: last + 1]) > 0]
        yield bucket, texts, np.maximum(offsets[texts] - low, 0)


@dataclass
class LanguageModel:
    languages: list[str]
    #: What each bucket adds to each language, and a last row of zeros.
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        data, offsets = utf8(texts)
        sums = np.zeros((len(offsets) - 1, len(self.languages)))
        for bucket, which, starts in _runs(data, offsets):
            if len(which):
                sums[which] += np.add.reduceat(self.weights[bucket], starts, axis=0)
        return sums / np.maximum(np.diff(offsets) - RUN + 1, 1)[:, None] + self.bias

    def shares(self, texts: pa.Array) -> np.ndarray:
        return softmax(self.logits(texts) * self.sharpness)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit(texts: list[str], languages: list[str], seed: int = 3) -> LanguageModel:
    """Train on four fifths of the texts and calibrate on the rest."""
    names = sorted(set(languages))
    target = np.searchsorted(names, languages)
    data, offsets = utf8(pa.array(texts, pa.string()))
    counts = np.zeros((len(texts), BUCKETS + 1), dtype=np.float32)
    for bucket, which, starts in _runs(data, offsets):
        for text, low, high in zip(which, starts, [*starts[1:], len(bucket)]):
            counts[text] += np.bincount(bucket[low:high], minlength=BUCKETS + 1)
    counts = counts[:, :BUCKETS] / np.maximum(counts[:, :BUCKETS].sum(axis=1, keepdims=True), 1)
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    check, learn = order[: len(order) // 5], order[len(order) // 5:]
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = random.normal(0, 0.1, (DIMENSIONS, len(names))).astype(np.float32)
    bias = np.zeros(len(names), dtype=np.float32)
    for epoch in range(EPOCHS):
        rate = 2.0 * (1 - epoch / EPOCHS)
        random.shuffle(learn)
        for start in range(0, len(learn), BATCH):
            rows = learn[start: start + BATCH]
            average = counts[rows] @ embedding
            slope = softmax(average @ output + bias)
            slope[np.arange(len(rows)), target[rows]] -= 1
            slope /= len(rows)
            step = counts[rows].T @ (slope @ output.T)
            output -= rate * average.T @ slope
            bias -= 0.1 * rate * slope.sum(axis=0)
            embedding -= 50 * rate * step
    weights = np.vstack([embedding @ output, np.zeros(len(names))]).astype(np.float32)
    model = LanguageModel(names, weights, bias)
    if len(check):
        held = pa.array([texts[k] for k in check], pa.string())
        logits, truth = model.logits(held), target[check]
        loss = lambda s: -np.log(np.maximum(softmax(logits * s)[np.arange(len(check)), truth], 1e-9)).mean()
        model.sharpness = float(min(2.0 ** np.arange(-3, 4.5, 0.5), key=loss))
        shares = softmax(logits * model.sharpness)
        scores, right = shares.max(axis=1), shares.argmax(axis=1) == truth
        for least in [0.0, *np.sort(scores)]:
            if right[scores >= least].mean() >= RELIABLE:
                model.least_score = float(least)
                break
        else:
            model.least_score = 1.0
    return model


def train(docs: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """A model of the languages of a bounded sample of rows for which ``learn`` holds; None if there is none."""
    usable = docs.where(learn & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    rows = usable.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = bounded_sample(rows, "id", MOST_TRAINING_DOCUMENTS).toPandas().sort_values(["id", "text"], kind="stable")
    return fit(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def predict(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``reliable`` to ``docs``.

    A text that is null or has no letter is ``und`` with score 0 and not
    reliable, and so is every text without a model. ``reliable`` is false for
    predictions that should be rejected. Repeated rows are judged alike, and an
    empty table stays empty. Columns of these three names are replaced.
    """

    def judge(texts: pa.Array) -> pa.Array:
        shares = model.shares(texts)
        names = pa.array(np.array(model.languages, dtype=object)[shares.argmax(axis=1)], pa.string())
        best = shares.max(axis=1)
        return pa.StructArray.from_arrays(
            [names, pa.array(best, pa.float64()), pa.array(best >= model.least_score)], names=["lang", "score", "reliable"])

    spoken = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    kind = "struct<lang:string, score:double, reliable:boolean>"
    judged = F.arrow_udf(in_slices(judge), kind)(F.col(text_col)) if model else F.lit(None).cast(kind)
    return docs.withColumn("_judged", judged).withColumns({
        "lang_pred": F.when(spoken, F.coalesce("_judged.lang", F.lit("und"))).otherwise("und"),
        "score": F.when(spoken, F.coalesce("_judged.score", F.lit(0.0))).otherwise(0.0),
        "reliable": spoken & F.coalesce("_judged.reliable", F.lit(False)),
    }).drop("_judged")
