"""Encode texts to byte-level BPE ids and back, as streams in constant memory.

A text is cut into words, and the bytes of each word are merged pair by pair,
the earliest merge of the model's list first. ``WordStream`` takes a word in
parts and gives out ids as soon as no later byte can change them. How many bytes
it must see for that follows from the merge list alone (``lookahead``). Decoding
turns ids into bytes block by block; a state machine keeps the bytes of an
unfinished character for the next block.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
import struct
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters and ids that are handled at a time.
BLOCK = 1 << 16
#: Words whose ids are remembered; those that are not in use any more are forgotten.
_REMEMBERED_WORDS = 200_000
_SHORT_WORD = 100

_SPACE = r"\t-\r \x85\xa0  -     　"
#: Letters and digits that Unicode 16 added, as ranges of code points; Python may know an earlier version only.
_NEW_LETTERS = """1c89-1c8a a7cb-a7cd a7da-a7dc 105c0-105f3 10d4a-10d65 10d6f-10d85 10ec2-10ec4 11380-11389 1138b 1138e
11390-113b5 113b7 113d1 113d3 11bc0-11be0 13460-143fa 16100-1611d 16d40-16d6c 18cff 1e5d0-1e5ed 1e5f0"""
_NEW_DIGITS = "10d40-10d49 116d0-116e3 11bf0-11bf9 16130-16139 16d70-16d79 1ccf0-1ccf9 1e5f1-1e5fa"


def _ranges(category: str, added: str, last: int) -> str:
    """Code points up to ``last`` of a general category (L or N), as ranges of a regular expression."""
    points = {c for c in range(last + 1) if unicodedata.category(chr(c))[0] == category}
    for part in added.split():
        first, _, end = part.partition("-")
        points.update(range(int(first, 16), min(int(end or first, 16), last) + 1))
    points = np.array(sorted(points))
    breaks = np.flatnonzero(np.diff(points) > 1)
    firsts, ends = points[np.concatenate([[0], breaks + 1])], points[np.concatenate([breaks, [len(points) - 1]])]
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(firsts, ends))


def word_pattern(last: int = 0x10FFFF) -> re.Pattern:
    """Cuts texts without code points above ``last`` into words: short English endings, letters, digits
    or other signs, each with at most one space before it, and white space."""
    letters, digits = _ranges("L", _NEW_LETTERS, last), _ranges("N", _NEW_DIGITS, last)
    return re.compile(
        f" ?[{letters}]++|'(?:[stmd]|re|ve|ll)| ?[{digits}]++| ?[^{_SPACE}{letters}{digits}]++|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in the model file. Printable Latin-1 characters stand for
    themselves, the other bytes for the code points from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes after which a cut between two tokens can't change any more.

    Later bytes can stop the merge of two tokens only by an earlier merge in the
    list that takes the end of the second one. That merge can itself depend only on
    a still earlier one further right, so such chains end. This is the length of the longest.
    """
    reach: dict[str, int] = {}
    parts: dict[str, tuple[str, str]] = {}
    for left, right in merges:
        end, beyond = right, reach.get(right, 0)
        while end in parts:
            end = parts[end][1]
            beyond = max(beyond, reach.get(end, 0))
        reach[left] = max(reach.get(left, 0), len(right) + beyond)
        parts.setdefault(left + right, (left, right))
    return max(reach.values(), default=0)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteCodec(dict):
    """Maps a word to its ids, packed as unsigned 32-bit integers, low byte first."""

    def __init__(self, model: bytes):
        super().__init__()
        spec = json.loads(model)
        vocabulary = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        values = byte_characters()
        self.lookahead = sufficient_lookahead(merges)
        self.byte_ids = [vocabulary[c] for c, _ in sorted(values.items(), key=lambda item: item[1])]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.specials = {t["content"]: _packed([t["id"]]) for t in spec["added_tokens"]}
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, self.specials)) or '(?!)'})")
        content = {i: bytes(map(values.__getitem__, token)) for token, i in vocabulary.items()}
        content |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.output = pa.array([content.get(i, b"") for i in range(max(content) + 1)], pa.binary())
        self.sizes = np.array([len(content.get(i, b"")) for i in range(max(content) + 1)])
        self.earlier: dict[str, bytes] = {}
        self.usual_words = word_pattern(0xFFFF)

    @cached_property
    def all_words(self) -> re.Pattern:
        """Classes that reach beyond 16 bits are slow to match, and few texts need them."""
        return word_pattern()

    def merge(self, data: bytes) -> list[int]:
        """Ids of ``data`` as one whole word."""
        ids = [self.byte_ids[b] for b in data]
        if len(ids) > _SHORT_WORD:
            return self._merge_long(ids)
        rank_of, never = self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, never) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < never:
            at = ranks.index(rank)
            ids[at: at + 2] = [self.merged[rank]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), never)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of the possible merges, so that time does not grow with the square of the length."""
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        possible = [(self.ranks[pair], at, pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(possible)
        while possible:
            rank, at, pair = heapq.heappop(possible)
            right = after[at]
            if right >= len(ids) or (ids[at], ids[right]) != pair:
                continue
            ids[at], ids[right] = self.merged[rank], -1
            after[at] = right = after[right]
            if right < len(ids):
                before[right] = at
            for first, second in ((before[at], at), (at, right)):
                if first >= 0 and second < len(ids) and (pair := (ids[first], ids[second])) in self.ranks:
                    heapq.heappush(possible, (self.ranks[pair], first, pair))
        return [i for i in ids if i >= 0]

    def __missing__(self, word: str) -> bytes:
        packed = self.earlier.get(word)
        if packed is None:
            data = word.encode()
            if len(data) > self.lookahead:
                stream = WordStream(self)
                return _packed(stream.feed(data) + stream.finish())
            # Nothing in a word this short settles before it ends.
            packed = _packed(self.merge(data))
        if len(self) >= _REMEMBERED_WORDS:
            self.earlier = dict(self)
            self.clear()
        self[word] = packed
        return packed

    def words(self, text: str):
        """Lists of the words of ``text``, in order."""
        pattern = self.usual_words if len(text.encode("utf-16-le")) == 2 * len(text) else self.all_words
        at = 0
        while at < len(text):
            end = at + BLOCK
            found = pattern.findall(text, at, end)
            if end < len(text):
                # What follows the block can change where the last words end.
                held = 0
                while found and held < 3:
                    held += len(found.pop())
                end -= held
                if not found:
                    found = [pattern.match(text, at).group()]
                    end = at + len(found[0])
            yield found
            at = end

    def encode(self, text: str) -> bytes:
        parts = []
        for part in self.special_pattern.split(text):
            if part in self.specials:
                parts.append(self.specials[part])
            else:
                parts.extend(b"".join(map(self.__getitem__, words)) for words in self.words(part))
        return b"".join(parts)

    def decode(self, packed: bytes) -> str:
        """Text of packed ids. Bytes that form no character become U+FFFD, unknown ids nothing."""
        ids = np.frombuffer(packed, "<u4")
        ids = ids[ids < len(self.sizes)]
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        parts = []
        for at in range(0, len(ids), BLOCK):
            block = self.output.take(pa.array(ids[at: at + BLOCK]))
            size = int(self.sizes[ids[at: at + BLOCK]].sum())
            parts.append(characters.decode(memoryview(block.buffers()[2])[:size]))
        return "".join(parts) + characters.decode(b"", final=True)


class WordStream:
    """Encodes one word that arrives in parts, holding little more than the model's lookahead."""

    def __init__(self, codec: ByteCodec):
        self.codec = codec
        self.waiting = b""

    def feed(self, data: bytes) -> list[int]:
        """Ids that are settled now."""
        settled = []
        step = 4 * self.codec.lookahead + 1
        for at in range(0, len(data), step):
            self.waiting += data[at: at + step]
            room = len(self.waiting) - self.codec.lookahead
            if room < step // 2:
                continue
            done = 0
            for i in self.codec.merge(self.waiting):
                if done + self.codec.sizes[i] > room:
                    break
                done += int(self.codec.sizes[i])
                settled.append(i)
            self.waiting = self.waiting[done:]
        return settled

    def finish(self) -> list[int]:
        """The remaining ids, once the word has ended."""
        ids = self.codec.merge(self.waiting)
        self.waiting = b""
        return ids


@lru_cache(maxsize=2)
def _codec(model: bytes) -> ByteCodec:
    return ByteCodec(model)


def encode_column(text: Column, model: bytes) -> Column:
    """Ids of each text, packed as unsigned 32-bit integers, low byte first. Null and empty texts give no
    ids. The text of a special token becomes that token; none is added."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([codec.encode(t.as_py() or "") for t in texts], pa.binary())

    return encode(text)


def decode_column(ids: Column, model: bytes) -> Column:
    """Text of packed ids. Null gives an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([codec.decode(r.as_py() or b"") for r in rows], pa.string())

    return decode(ids)


def round_trip(
    docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "token_ids", decoded_col: str = "decoded_text"
) -> DataFrame:
    """Add each text's packed ids and the text decoded from them to ``docs``.

    A null text counts as empty. Repeated rows are encoded alike, whole texts
    of any length are encoded, and an empty table stays empty. Columns of
    ``docs`` that already have one of the two new names are replaced.
    """
    encoded = docs.withColumn(ids_col, encode_column(F.col(text_col), model))
    return encoded.withColumn(decoded_col, decode_column(F.col(ids_col), model))
