"""Toxicity scores from a convolutional network over hashed words.

Each word has an embedding, found by the word's hash. Filters one, two and
three words wide slide over the text; each reports its strongest answer
anywhere in the text, and a logistic output weighs these answers. An embedding
starts out with the evidence that its word gives alone, and all parts are then
trained together in numpy. Many labelled documents are dealt to several tasks: each
trains the same first network on its share, and the outcomes are averaged. Documents
that took no part in the training set the threshold of each language, told by its
common words; scores are shifted so that every language's threshold falls on the
same score.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored
from pitwall.llm.text_rules import LANGUAGES, nearest_language
from pitwall.llm.training import labelled_texts
from pitwall.llm.words import in_slices, slices, split_words, utf8

#: Labelled documents that one task trains on. More of them are dealt to more tasks.
SHARE_DOCUMENTS = 8000
#: Where more words than this are known, those whose hashes begin alike share an embedding.
WORD_BITS = 18
THRESHOLD = 0.7
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
EPOCHS = 6
HASH_BITS = 24
#: Toxic documents that a language needs in the check rows for a threshold of its own.
LEAST_POSITIVES = 10
_BLOCK_WORDS = 1 << 17

# ASCII other than letters and digits separates words here.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words of all texts, where each text's words begin, and its language."""
    data, offsets = utf8(texts)
    words = split_words(_LETTERS[data], offsets, ignore_case=True)
    return (words.hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64), words.first, nearest_language(words)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    #: Hashes that have an embedding, in order. All other words share the last, which is zero.
    known: np.ndarray
    embedding: np.ndarray
    #: For each width: (width, dimensions, filters).
    filters: list[np.ndarray]
    shift: np.ndarray
    output: np.ndarray
    bias: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES) + 1))
    #: Last bits of a word's hash that ``known`` leaves out.
    unused_bits: int = 0

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes >> self.unused_bits
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[place] == hashes, place, len(self.known))

    def logits(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """One number per text, from its strongest answer to each filter; NaN for a text without words."""
        reach, counts = max(WIDTHS) - 1, np.diff(first)
        spoken = np.flatnonzero(counts)
        starts = first[spoken]
        strongest = np.full((len(spoken), FILTERS * len(WIDTHS)), -np.inf)
        tables = [np.einsum("vd,df->vf", self.embedding, w).astype(np.float32) for weights in self.filters for w in weights]
        places = [n * FILTERS for n, width in enumerate(WIDTHS) for _ in range(width)]
        offsets = [k for width in WIDTHS for k in range(width)]
        # Blocks bound the memory for any number and length of texts.
        for low in range(0, len(hashes), _BLOCK_WORDS):
            high = min(low + _BLOCK_WORDS, len(hashes))
            begin, end = np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, high)
            rows = np.append(self.rows(hashes[low: high + reach]), np.full(reach, len(self.known)))
            last = np.repeat(first[spoken[begin:end] + 1], np.diff(np.append(np.maximum(starts[begin:end], low), high))) - low
            answers = np.zeros((high - low, strongest.shape[1]), dtype=np.float32)
            for table, place, k in zip(tables, places, offsets):
                at = np.arange(k, high - low + k)
                # Beyond a text's last word lie empty words.
                answers[:, place: place + FILTERS] += table[np.where(at < last, rows[at], len(self.known))]
            pooled = np.maximum.reduceat(answers, np.maximum(starts[begin:end] - low, 0), axis=0)
            strongest[begin:end] = np.maximum(strongest[begin:end], pooled)
        out = np.full(len(counts), np.nan)
        out[spoken] = np.maximum(strongest + self.shift, 0) @ self.output + self.bias
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        hashes, first, language = _words(texts)
        centred = self.logits(hashes, first) - self.thresholds[language]
        return np.where(np.isnan(centred), 0.0, sigmoid(centred + np.log(THRESHOLD / (1 - THRESHOLD))))


def _start(known: np.ndarray, seen: np.ndarray, bad: np.ndarray, share: float, random) -> ToxicityModel:
    """A network whose embeddings hold, in their first dimension, the log odds of each word's documents:
    ``seen`` in all, ``bad`` of them toxic, as is a ``share`` of all documents."""
    prior = max(share, 1e-3)
    odds = np.log((bad + 2 * prior) / (seen - bad + 2 * (1 - prior))) - np.log(prior / (1 - prior))
    often = seen > 1
    known, odds = known[often], odds[often]
    embedding = np.zeros((len(known) + 1, DIMENSIONS))
    embedding[:-1] = random.normal(0, 0.02, (len(known), DIMENSIONS))
    embedding[:-1, 0] = odds / 3
    filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
    for weights in filters:
        weights[:, 0] = np.abs(weights[:, 0]) + 1 / len(weights)
    count = FILTERS * len(WIDTHS)
    return ToxicityModel(known, embedding, filters, np.full(count, -0.3), np.full(count, 1.0 / FILTERS), -1.0)


def _documents_of_words(hashes: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all documents, with the number of documents and of toxic ones that hold each."""
    distinct = [np.unique(h) for h in hashes]
    known, place, seen = np.unique(np.concatenate(distinct), return_inverse=True, return_counts=True)
    return known, seen, np.bincount(place, np.repeat(toxic, [len(d) for d in distinct]), minlength=len(known))


def _train(model: ToxicityModel, rows: list[np.ndarray], toxic: np.ndarray, random) -> None:
    """Adaptive gradient steps, one document at a time. Only the strongest answers pass a slope back."""
    parts = [model.embedding, *model.filters, model.shift, model.output]
    memory = [np.full_like(p, 1e-2) for p in parts]
    bias_memory = 1e-2

    def step(k: int, at, slope: np.ndarray, rate: float) -> None:
        memory[k][at] += slope**2
        parts[k][at] -= rate * slope / np.sqrt(memory[k][at])

    pad = np.full(max(WIDTHS) - 1, len(model.known), dtype=np.int64)
    for epoch in range(EPOCHS):
        rate = 0.05 * (1 - epoch / EPOCHS)
        for k in random.permutation(len(rows)):
            text = np.concatenate([rows[k], pad])
            vectors = model.embedding[text]
            places, pooled = [], []
            for weights in model.filters:
                answer = sum(vectors[j: len(rows[k]) + j] @ w for j, w in enumerate(weights))
                places.append(answer.argmax(axis=0))
                pooled.append(answer.max(axis=0))
            hidden = np.concatenate(pooled) + model.shift
            active = np.maximum(hidden, 0)
            error = sigmoid(active @ model.output + model.bias) - toxic[k]
            if abs(error) < 0.01:
                continue
            back = error * model.output * (hidden > 0)
            step(len(parts) - 1, slice(None), error * active, rate)
            step(len(parts) - 2, slice(None), back, rate)
            bias_memory += error**2
            model.bias -= rate * error / np.sqrt(bias_memory)
            for n, (weights, place) in enumerate(zip(model.filters, places)):
                share = back[n * FILTERS: (n + 1) * FILTERS]
                for j in range(len(weights)):
                    at = text[place + j]
                    to_words = share[:, None] * weights[j].T
                    step(n + 1, j, (share[:, None] * model.embedding[at]).T, rate)
                    touched, inverse = np.unique(at, return_inverse=True)
                    slope = np.zeros((len(touched), DIMENSIONS))
                    np.add.at(slope, inverse, to_words)
                    step(0, touched[touched < len(model.known)], slope[touched < len(model.known)], rate)


def _best_threshold(logits: np.ndarray, toxic: np.ndarray, count: np.ndarray | int = 1) -> float:
    """Middle of the gap between two scores at which precision and recall are best balanced (F1).
    Each score may stand for a ``count`` of documents, ``toxic`` of them toxic."""
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.cumsum(np.broadcast_to(count, len(order))[order]) + toxic.sum())
    best = int(f1.argmax())
    below = logits[order[best + 1]] if best + 1 < len(order) else logits[order[best]] - 1
    return float((logits[order[best]] + below) / 2)


def fit(texts: list[str], toxic: list[int], seed: int = 5) -> ToxicityModel | None:
    """Train on three quarters of the texts and set the thresholds on the rest. None without both labels."""
    slices = [_words(pa.array(texts[k: k + 500], pa.string())) for k in range(0, max(1, len(texts)), 500)]
    hashes, language = (np.concatenate([part[k] for part in slices]) for k in (0, 2))
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(part[1]) for part in slices]))])
    toxic = np.asarray(toxic, dtype=float)
    spoken = np.flatnonzero(np.diff(first))
    if len(np.unique(toxic[spoken])) < 2:
        return None
    random = np.random.default_rng(seed)
    order = random.permutation(spoken)
    learn, check = order[len(order) // 4:], order[: len(order) // 4]
    own = lambda k: hashes[first[k]: first[k + 1]]
    model = _start(*_documents_of_words([own(k) for k in learn], toxic[learn]), toxic[learn].mean(), random)
    _train(model, [model.rows(own(k)) for k in learn], toxic[learn], random)
    logits = model.logits(hashes, first)
    whole = check if toxic[check].sum() >= LEAST_POSITIVES else order
    model.thresholds[:] = _best_threshold(logits[whole], toxic[whole])
    for k in range(len(LANGUAGES)):
        rows = check[language[check] == k]
        if toxic[rows].sum() >= LEAST_POSITIVES:
            model.thresholds[k] = _best_threshold(logits[rows], toxic[rows])
    return model


def _fit_share(table: pa.Table) -> pa.Table:
    table = table.sort_by("id")
    return pa.table({"model": [pickle.dumps(fit(table["text"].to_pylist(), table["label"].to_pylist()))]})


def _hashed(batches):
    """Word hashes and language of each text that has words."""
    for batch in (b.slice(*part) for b in batches for part in slices(b.column("text"))):
        hashes, first, language = _words(batch.column("text"))
        own = [hashes[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:])]
        out = pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("toxic"), batch.column("checks"), pa.array(language, pa.int32()), pa.array(own, pa.binary())],
            names=["id", "toxic", "checks", "language", "words"])
        yield out.filter(pa.array(np.diff(first) > 0))


def _hashes(batch) -> list[np.ndarray]:
    return [np.frombuffer(w, dtype=np.int32).astype(np.int64) for w in batch.column("words").to_pylist()]


def _count_words(batches):
    for batch in batches:
        if batch.num_rows:
            counts = _documents_of_words(_hashes(batch), batch.column("toxic").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in counts], names=["word", "seen", "bad"])


def _parameters(model: ToxicityModel) -> np.ndarray:
    """All that training changes, in rows of ``DIMENSIONS`` numbers. The embeddings come first."""
    rest = np.concatenate([*[w.ravel() for w in model.filters], model.shift, model.output, [model.bias]])
    return np.concatenate([model.embedding, np.resize(rest, (-(-len(rest) // DIMENSIONS), DIMENSIONS))])


def _set_parameters(model: ToxicityModel, rows: np.ndarray) -> None:
    model.embedding, rest = rows[: len(model.embedding)], rows[len(model.embedding):].ravel()
    ends = np.cumsum([*[w.size for w in model.filters], len(model.shift), len(model.output)])
    *filters, model.shift, model.output, last = np.split(rest, ends)
    model.filters, model.bias = [f.reshape(w.shape) for f, w in zip(filters, model.filters)], float(last[0])


def _train_share(start: ToxicityModel, seed: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("words", "ascending")])
        model, before = pickle.loads(pickle.dumps(start)), _parameters(start)
        _train(model, [model.rows(h) for h in _hashes(table)], table["toxic"].to_numpy(), np.random.default_rng(seed))
        after = _parameters(model)
        changed = np.flatnonzero((after != before).any(axis=1))
        return pa.table({"row": changed, **{f"v{k}": after[changed, k] for k in range(DIMENSIONS)}})

    return run


def _logits(model: ToxicityModel):
    def run(words: pa.Array) -> pa.Array:
        hashes = [np.frombuffer(w, dtype=np.int32).astype(np.int64) for w in words.to_pylist()]
        first = np.concatenate([[0], np.cumsum([len(h) for h in hashes], dtype=np.int64)])
        return pa.array(model.logits(np.concatenate([*hashes, np.zeros(0, np.int64)]), first), pa.float64())

    return run


def fit_in_shares(rows: DataFrame, shares: int, seed: int = 5) -> ToxicityModel | None:
    """``fit`` for any number of documents (``id``, ``text``, ``label``), dealt to ``shares`` tasks.

    The driver receives the counts of known words, the averaged network and the
    scores of the check rows, counted in steps of a hundredth."""
    marked = rows.select("id", "text", F.col("label").cast("double").alias("toxic"), (
        F.pmod(F.xxhash64(F.lit("check"), "id"), F.lit(4)) == 0).alias("checks"))
    words = stored(marked.mapInArrow(_hashed, "id long, toxic double, checks boolean, language int, words binary"), "toxicity-words")
    learn = words.where("not checks")
    share, least, most = learn.agg(F.avg("toxic"), F.min("toxic"), F.max("toxic")).first()
    if least == most:
        return None
    counts = stored(learn.select("words", "toxic").mapInArrow(_count_words, "word long, seen long, bad long").groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("bad").alias("bad")).where("seen > 1"), "toxicity-counts")
    unused = HASH_BITS - WORD_BITS if counts.count() > 1 << WORD_BITS else 0
    known = counts.groupBy(F.shiftright("word", unused).alias("word")).agg(
        F.sum("seen").alias("seen"), F.sum("bad").alias("bad")).toArrow().sort_by("word")
    model = _start(*[known[c].to_numpy() for c in ("word", "seen", "bad")], share, np.random.default_rng(seed))
    model.unused_bits = unused

    number = F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int").alias("share")
    dealt = learn.select("id", "toxic", "words", number).repartitionById(shares, "share")
    values = [f"v{k}" for k in range(DIMENSIONS)]
    trained = dealt.groupBy("share").applyInArrow(_train_share(model, seed), ", ".join(["row long", *[f"{v} double" for v in values]]))
    # A word's embedding is averaged over the shares that hold it.
    means = trained.groupBy("row").agg(*[F.avg(v).alias(v) for v in values]).toArrow()
    parameters = _parameters(model)
    parameters[means["row"].to_numpy()] = np.stack([means[v].to_numpy() for v in values], axis=1)
    _set_parameters(model, parameters)

    logit = F.round(F.arrow_udf(_logits(model), "double")("words"), 2).alias("logit")
    scored = words.select("checks", "language", "toxic", logit).groupBy("checks", "language", "logit").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).toPandas().sort_values("logit")
    best = lambda part: _best_threshold(*[part[c].to_numpy() for c in ("logit", "toxic", "n")])
    check = scored[scored["checks"]]
    model.thresholds[:] = best(check if check["toxic"].sum() >= LEAST_POSITIVES else scored)
    for k, own in check.groupby("language"):
        if k >= 0 and own["toxic"].sum() >= LEAST_POSITIVES:
            model.thresholds[k] = best(own)
    return model


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel | None:
    """A model of all labelled documents; None if they don't show both labels."""
    rows = labelled_texts(docs, labels, label_col, id_col, text_col)
    shares = -(-rows.count() // SHARE_DOCUMENTS)
    if shares > 1:
        return fit_in_shares(rows, shares)
    models = rows.groupBy().applyInArrow(_fit_share, "model binary").collect()
    return pickle.loads(models[0]["model"]) if models else None


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """Score of each text from 0 to 1; from ``THRESHOLD`` on it counts as toxic.
    A null text or one without words scores 0, and so does any text without a model."""
    if model is None:
        return F.lit(0.0)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return F.arrow_udf(in_slices(score), "double")(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` without toxic documents. Repeated rows share their fate; other columns pass through."""
    return docs.where(toxicity(F.col(text_col), model) < THRESHOLD)
