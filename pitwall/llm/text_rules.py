"""Rules that judge the quality of whole texts.

First come plain limits on length and repetition. What passes them is compared
with its own language: the shares of character classes and of common words in
the text against those of the corpus. Each language's reference is a sum over
all documents in it; languages without a list of common words share that of their
script. The distance is the Jensen-Shannon distance (0 for
equal distributions, 1 for distributions with nothing in common).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored
from pitwall.llm.words import Words, in_slices, split_words, utf8, window_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Words that make up much of ordinary text in each language.
COMMON_WORDS = {
    "en": "the of and to in is that it for as with was by be on at this from are or an have not a".split(),
    "de": "der die das und in zu den ist mit von für auf im dem nicht ein eine als auch es an sich".split(),
    "fr": "le la les de des du et en un une est que qui dans pour sur pas par au avec il elle ce".split(),
    "es": "el la los las de del y en un una es que por para con no su se lo al como más".split(),
}
#: First UTF-8 bytes of the letters of other scripts than Latin.
SCRIPTS = {
    "greek": range(0xCE, 0xD0), "cyrillic": range(0xD0, 0xD4), "armenian or hebrew": range(0xD4, 0xD8),
    "arabic": range(0xD8, 0xDC), "indic or thai": range(0xE0, 0xE1), "kana or han": range(0xE3, 0xEA), "hangul": range(0xEA, 0xEE),
}
#: Share of common words from which on a text counts as one in their language.
LEAST_COMMON_PERCENT = 5
#: Characters and words that a text needs before its shares mean anything.
LEAST_CHARACTERS, LEAST_WORDS_TO_COMPARE = 200, 40
#: Distances beyond which a text is unlike its language: in characters alone, or in both together.
FAR_CHARACTERS, ODD_CHARACTERS, ODD_WORDS = 0.3, 0.13, 0.25
#: The same for the characters of a Latin text in no known language.
FAR_UNNAMED = 0.16

LANGUAGES = sorted(COMMON_WORDS)
VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words})
CLASSES = ["lower", "upper", "other letters", "digits", "space", "line ends", "sentence marks", "other marks", "symbols"]

_CLASS = np.full(256, CLASSES.index("other marks"), dtype=np.uint8)
for _name, _bytes in {
    "lower": range(97, 123), "upper": range(65, 91), "digits": range(48, 58), "space": b" \t", "line ends": b"\n\r\x0b\x0c",
    "sentence marks": b".,;:'", "symbols": SYMBOLS, "other letters": range(0xC0, 0x100),
}.items():
    _CLASS[list(_bytes)] = CLASSES.index(_name)
_CLASS[0x80:0xC0] = len(CLASSES)


#: Number of the script that a byte begins a letter of: 0 for none, 1 for Latin, then those of ``SCRIPTS``.
_SCRIPT = np.zeros(256, dtype=np.uint8)
_SCRIPT[[*range(65, 91), *range(97, 123), *range(0xC3, 0xCA)]] = 1
for _number, _bytes in enumerate(SCRIPTS.values(), 2):
    _SCRIPT[list(_bytes)] = _number


def _hashes(words: list[str]) -> np.ndarray:
    data, offsets = utf8(pa.array(words, pa.string()))
    return split_words(data, offsets, ignore_case=True).hashes


_ORDER = np.argsort(_hashes(VOCABULARY))
_KNOWN = _hashes(VOCABULARY)[_ORDER]
_IN_LANGUAGE = np.array([[w in COMMON_WORDS[lang] for lang in LANGUAGES] for w in VOCABULARY], dtype=np.int64)


def common_words(words: Words) -> np.ndarray:
    """How often each word of ``VOCABULARY`` occurs in each text; the words must be hashed without case."""
    place = np.minimum(np.searchsorted(_KNOWN, words.hashes), len(_KNOWN) - 1)
    hit = np.flatnonzero(_KNOWN[place] == words.hashes)
    text = np.searchsorted(words.first, hit, "right") - 1
    count = len(words.first) - 1
    flat = np.bincount(text * len(VOCABULARY) + _ORDER[place[hit]], minlength=count * len(VOCABULARY))
    return flat.reshape(count, len(VOCABULARY))


def character_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of characters of each of ``CLASSES`` in each text."""
    out = np.zeros((len(offsets) - 1, len(CLASSES)), dtype=np.int64)
    for i in range(len(out)):
        text = data[offsets[i]: offsets[i + 1]]
        # The second and later bytes of a character have no class.
        out[i] = np.bincount(_CLASS[text], minlength=len(CLASSES) + 1)[: len(CLASSES)]
    return out


def main_script(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of the script in ``SCRIPTS`` that most letters of each text belong to, -1 for Latin or no letters."""
    counts = [np.bincount(_SCRIPT[data[a:b]], minlength=len(SCRIPTS) + 2)[1:] for a, b in zip(offsets[:-1], offsets[1:])]
    return np.array([c.argmax() for c in counts], dtype=np.int64) - 1


def nearest_language(words: Words, common: np.ndarray | None = None, least_percent: int = 0) -> np.ndarray:
    """Number of the language with the most common words in each text, -1 without any or with fewer than
    ``least_percent`` of all words. ``common`` may hold the counts of ``common_words``."""
    votes = (common_words(words) if common is None else common) @ _IN_LANGUAGE
    most = votes.max(axis=1)
    return np.where((most > 0) & (100 * most >= least_percent * np.diff(words.first)), votes.argmax(axis=1), -1)


def repeated_words(words: list[bytes], hashes: np.ndarray) -> int:
    """Number of words that lie in a run of ``WINDOW`` words found twice or more in the text."""
    windows = window_hashes(hashes, WINDOW)
    if len(np.unique(windows)) == len(windows):
        return 0  # equal runs have equal hashes
    seen: dict[tuple, int] = {}
    runs = [tuple(words[k: k + WINDOW]) for k in range(len(windows))]
    for run in runs:
        seen[run] = seen.get(run, 0) + 1
    covered = np.zeros(len(words), dtype=bool)
    for k, run in enumerate(runs):
        if seen[run] > 1:
            covered[k: k + WINDOW] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    spoken = [line for line in lines if line.split()]
    return len(spoken) - len(set(spoken))


def measure(texts: pa.Array) -> pa.Array:
    """What the rules need to know of each text, as ``MEASURES`` names it."""
    data, offsets = utf8(texts)
    found = split_words(data, offsets)
    lowered = split_words(data, offsets, ignore_case=True)
    count = len(texts)
    starts_character = (data & 0xC0) != 0x80
    characters = np.concatenate([[0], np.cumsum(starts_character)])
    per_word = np.concatenate([[0], np.cumsum(characters[found.ends] - characters[found.starts])])
    classes = character_classes(data, offsets)
    common = common_words(lowered)
    lines, repeats = np.zeros(count, np.int64), np.zeros(count, np.int64)
    for i in range(count):
        low, high = offsets[i], offsets[i + 1]
        first, last = found.first[i], found.first[i + 1]
        raw = data[low:high].tobytes()
        lines[i] = repeated_lines(raw)
        if last - first > WINDOW:
            repeats[i] = repeated_words(raw.split(), found.hashes[first:last])
    others = (np.diff(found.first) - common.sum(axis=1))[:, None]
    language, script = nearest_language(lowered, common, LEAST_COMMON_PERCENT), main_script(data, offsets)
    near = [list(SCRIPTS)[s] if s >= 0 else LANGUAGES[k] if k >= 0 else None for k, s in zip(language, script)]
    lists = lambda rows: pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.int64()))
    columns = [np.diff(found.first), per_word[found.first[1:]] - per_word[found.first[:-1]],
               classes[:, CLASSES.index("symbols")], lines, repeats]
    return pa.StructArray.from_arrays(
        [*[pa.array(c.astype(np.int64)) for c in columns], pa.array(near, pa.string()), lists(classes), lists(np.hstack([common, others]))],
        names=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "near_lang", "classes", "common"],
    )


MEASURES = (
    "struct<n_words:long, word_chars:long, n_symbols:long, n_dup_lines:long, n_repeat_words:long, "
    "near_lang:string, classes:array<long>, common:array<long>>"
)


def distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, base 2, of each row of counts from the same row of ``references``."""
    share = lambda rows: rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)
    p, q = share(counts), share(references)
    middle = (p + q) / 2
    part = lambda x: np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)
    return np.sqrt(np.maximum(0, (part(p) + part(q)) / 2))


def _without_accents(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Character counts in which all small and accented letters of the given rows are one class."""
    merged = counts.copy()
    merged[rows, CLASSES.index("lower")] += merged[rows, CLASSES.index("other letters")]
    merged[rows, CLASSES.index("other letters")] = 0
    return merged


def _distances(references: dict[str | None, tuple[list[int], list[int]]]):
    """A column function: distances of character and word counts from their language's."""

    def compare(languages: pa.Array, classes: pa.Array, common: pa.Array) -> pa.Array:
        names, out = languages.to_pylist(), []
        limits = (LEAST_CHARACTERS, LEAST_WORDS_TO_COMPARE)
        for k, (column, least) in enumerate(zip((classes, common), limits)):
            counts = column.flatten().to_numpy().reshape(len(names), -1)
            known = np.array([references[n][k] for n in names]).reshape(counts.shape)
            if k == 0:
                # How many letters have accents says nothing in an unknown language.
                unnamed = np.array([n is None for n in names], dtype=bool)
                counts, known = _without_accents(counts, unnamed), _without_accents(known, unnamed)
            out.append(pa.array(distance(counts, known), mask=counts.sum(axis=1) < least))
        return pa.StructArray.from_arrays(out, names=["character_distance", "word_distance"])

    return F.arrow_udf(compare, "struct<character_distance:double, word_distance:double>")


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its measures and whether it is kept.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``near_lang`` (the language whose common
    words are most frequent; for other scripts than Latin the script; else null), ``character_distance``,
    ``word_distance``, ``base_failed`` and ``kept``. A null text has no words and so
    fails the plain limits, as an empty one does. A distance is null where the
    text is too short for it, and then rejects nothing. A Latin text in no known
    language has no reference for its words; its characters are compared with those of all Latin texts. Each
    row gets a row, repeated ones and null ids too; other columns are ignored; an
    empty table gives an empty result.
    """
    measured = stored(
        docs.select(F.col(id_col).alias("_id"), F.arrow_udf(in_slices(measure), MEASURES)(F.col(text_col)).alias("m")).select("_id", "m.*"), "text-measures")
    sums = lambda name, size: F.array(*[F.sum(F.col(name)[k]) for k in range(size)])
    # One row for each language of COMMON_WORDS and each script, and one for Latin texts of no known language.
    totals = measured.groupBy("near_lang").agg(sums("classes", len(CLASSES)), sums("common", len(VOCABULARY) + 1)).collect()
    references = {r[0]: (r[1], r[2]) for r in totals if r[0]}
    latin = [r for r in totals if r[0] not in SCRIPTS]
    references[None] = tuple(np.sum([r[k] for r in latin], axis=0).tolist() for k in (1, 2)) if latin else None
    judged = measured.withColumn("_far", _distances(references)("near_lang", "classes", "common")).select("*", "_far.*")
    judged = judged.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    unlike = F.when(F.col("near_lang").isNull(), F.col("character_distance") > FAR_UNNAMED).otherwise(
        (F.col("character_distance") > FAR_CHARACTERS) | (
            (F.col("character_distance") > ODD_CHARACTERS) & (F.col("word_distance") > ODD_WORDS)))
    return judged.select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "near_lang",
        "character_distance", "word_distance", "base_failed", (~F.col("base_failed") & ~F.coalesce(unlike, F.lit(False))).alias("kept"))
