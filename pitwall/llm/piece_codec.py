"""Encode texts to SentencePiece ids and back, for models that merge pairs.

Such a model defines a text's ids by merging neighbouring pieces, best score
first. ``PieceCodec`` reaches the same ids from left to right. For each prefix
of the text it stores the last piece of the prefix's encoding. An automaton
lists the vocabulary's pieces that end where the prefix ends, and exactly one of
them is compatible with the last piece of the prefix before it: encoding the two
side by side leaves them apart. Following the stored pieces back from the end of
the text gives its ids. Results of single words are remembered, up to a bound.
"""

from __future__ import annotations

import re
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_REMEMBERED_WORDS = 200_000
_REMEMBERED_PAIRS = 300_000


class PieceCodec(dict):
    """Maps a word, as the model sees it, to its packed 32-bit ids."""

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.pieces = [sp.id_to_piece(i) for i in range(size)]
        special = [i for i in range(size) if sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)]
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in range(size) if sp.is_byte(i)}
        plain = sorted(set(range(size)) - set(special) - set(self.byte_ids.values()))
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: sp.get_score(i) for i in plain}
        self.parts: dict[str, tuple[str, str] | None] = {}
        self.unknown = sp.unk_id()
        self.lengths = [len(p) for p in self.pieces]
        self.pairs: dict[int, bool] = {}
        self.earlier: dict[str, bytes] = {}
        # Words can be encoded one by one if no piece reaches from one into the next.
        joined = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.|[A-Za-zÀ-ɏ][.,]", re.DOTALL)
        words = f"{SPACE}*[A-Za-zÀ-ɏ]+(?=[.,])|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"
        self.words = re.compile(".+" if any(map(joined.search, self.ids)) else words, re.DOTALL)
        probe = " ﬁ  Ａ é\t"
        self.keeps_text = sp.normalize(probe) == SPACE + probe.replace(" ", SPACE)
        self.output = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for i in special:
            self.output[i] = " ⁇ ".encode() if i == self.unknown else b""
        for value, i in self.byte_ids.items():
            self.output[i] = bytes([value])

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every piece in a text; decoding does without it."""
        found = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            found.add_word(piece, (i, len(piece)))
        found.make_automaton()
        return found

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by the model's definition."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            self.last_merge = parts[-at], parts[1 - at]
            parts[-at: 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def last_parts(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge completes ``piece``, both with better
        scores than it has; None if there are no such two."""
        if piece not in self.parts:
            whole = len(piece) > 1 and self.merge(piece) == [piece]
            left, right = self.last_merge if whole else ("", "")
            older = all(len(p) == 1 or (self.last_parts(p) and self.scores[p] > self.scores[piece]) for p in (left, right))
            self.parts[piece] = (left, right) if whole and older else None
        return self.parts[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Undo the merges beside the border of two pieces, latest first, and
        look for one across the border that would have come before them."""
        if any(len(p) > 1 and self.last_parts(p) is None for p in (left, right)):
            return self.merge(left + right) == [left, right]
        limit, across_first = -np.inf, True
        while True:
            across = self.scores.get(left + right, -np.inf)
            if across > limit or (across == limit > -np.inf and across_first):
                return False
            ages = [self.scores[p] if len(p) > 1 else np.inf for p in (left, right)]
            if ages == [np.inf, np.inf]:
                return True
            # Of equal scores the merge further left comes first, so the right one is undone first.
            across_first = ages[1] <= ages[0]
            limit = min(ages)
            if across_first:
                right = self.last_parts(right)[0]
            else:
                left = self.last_parts(left)[1]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two pieces stay apart when their joined text is encoded.
        ``left`` is -1 at the start of a word or after an unknown character."""
        piece = self.pieces[right]
        return self.merge(piece) == [piece] if left < 0 else self.stay_apart(self.pieces[left], piece)

    def __missing__(self, word: str) -> bytes:
        packed = self.earlier.get(word)
        if len(self) >= _REMEMBERED_WORDS:
            # Words in use move over from the earlier half; the others are forgotten.
            self.earlier = dict(self)
            self.clear()
        if packed is None:
            packed = np.array(self.encode_word(word), dtype=np.int32).tobytes()
        self[word] = packed
        return packed

    def encode_word(self, word: str) -> list[int]:
        pairs = self.pairs
        last = [-1] * (len(word) + 1)
        filled = 0
        for end, (piece, size) in self.automaton.iter(word):
            end += 1
            if end == filled:
                continue
            pair = (last[end - size] << 32) + piece
            apart = pairs.get(pair)
            if apart is None:
                if len(pairs) >= _REMEMBERED_PAIRS:
                    pairs.clear()
                apart = pairs[pair] = self.compatible(last[end - size], piece)
            if apart:
                last[end] = piece
                filled = end
        ids: list[int] = []
        at = len(word)
        while at:
            piece = last[at]
            if piece >= 0:
                ids.append(piece)
                at -= self.lengths[piece]
            else:
                at -= 1
                ids.extend([self.byte_ids[b] for b in reversed(word[at].encode())] if self.byte_ids else [self.unknown])
        ids.reverse()
        return ids

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        normal = SPACE + text.replace(" ", SPACE) if self.keeps_text else self.processor.normalize(text)
        return b"".join(map(self.__getitem__, self.words.findall(normal)))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """The model file at a path that this process can open; tasks receive its bytes."""
    with open(path, "rb") as file:
        return file.read()


def encode_column(text: Column, model: bytes) -> Column:
    """Ids of each text as an array of int, without begin and end ids. Null and empty texts give no ids."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        packed = [codec.encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))

    return encode(text)


def decode_column(ids: Column, model: bytes) -> Column:
    """Text of each array of ids. A null array gives an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([codec.decode(r.values.to_numpy().tolist()) if r.is_valid else "" for r in rows], pa.string())

    return decode(ids)


def round_trip(
    docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "piece_ids", decoded_col: str = "decoded_text"
) -> DataFrame:
    """Add each text's ids and the text decoded from them to ``docs``.

    A null text counts as empty. Repeated rows are encoded alike, whole texts
    of any length are encoded, and an empty table stays empty. Columns of
    ``docs`` that already have one of the two new names are replaced.
    """
    encoded = docs.withColumn(ids_col, encode_column(F.col(text_col), model))
    return encoded.withColumn(decoded_col, decode_column(F.col(ids_col), model))
