"""Byte-level tokens, hash trees and importance resampling on small tables made up
here, against the tokenizer library and plain Python versions of the same definitions."""

from __future__ import annotations

import math
import os
import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm import byte_codec, hash_tree, jobs, resampling

#: Further columns have names that the operators use themselves.
DOCS = "doc_id long, text string, source string, id string, tree string, place string, line string, n string"
ODD_TEXTS = [None, "", " \n\t", "one", "One two", "ß ü é\x1cx y\x85z", "x " * 40_000, "<|endoftext|> it's<|endoftext|>", "\n\n"]


def documents(spark, texts, sources=None):
    return spark.createDataFrame([(k, t, sources[k] if sources else "s", "a", "b", "c", "d", "e") for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def byte_model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_MODEL)
    with open(path, "rb") as file:
        content = file.read()
    return byte_codec.ByteCodec(content), Tokenizer.from_file(path), content


def test_byte_ids_equal_the_library_and_decode_to_the_text(spark, byte_model):
    _, library, content = byte_model
    rng = random.Random(3)
    pieces = list("aeTtsr'   \n\t\r.,<!0129é中文ß²٣ 　👍\x00\x1c\x85ᲊ\U000105c0") + ["'re", "'ll", "<|endoftext|>"]
    texts = ODD_TEXTS + ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(600)] * 2
    rows = byte_codec.round_trip(documents(spark, texts), content).select("doc_id", "token_ids", "decoded_text").collect()
    assert len(rows) == len(texts)
    for k, ids, decoded in rows:
        expected = library.encode(texts[k] or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == library.decode(expected, skip_special_tokens=False) == (texts[k] or "")
    assert byte_codec.round_trip(documents(spark, texts).limit(0), content).count() == 0


def test_words_longer_than_the_lookahead_are_encoded_in_bounded_memory(byte_model):
    codec, library, _ = byte_model
    rng = random.Random(4)
    tokens = [t.lstrip("Ġ") for t in library.get_vocab() if t.lstrip("Ġ").isalpha()]
    word = "".join(rng.choice(tokens) for _ in range(8_000))
    for text in (word, "a" * 70_000, "中文字" * 9_000, " " * 66_000 + "x", "x" * (byte_codec.BLOCK - 1) + "'re", "DRAGON" * 999):
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    stream, data, ids = byte_codec.WordStream(codec), word.encode(), []
    for at in range(0, len(data), 997):
        ids += stream.feed(data[at: at + 997])
        assert len(stream.waiting) < 8 * codec.lookahead
    assert ids + stream.finish() == codec.merge(data)


def test_any_later_bytes_leave_settled_ids_alone(byte_model):
    codec, _, _ = byte_model
    rng = random.Random(5)
    for _ in range(200):
        word = "".join(rng.choice(["DRAG", "ON", "s", "th", "ing", "er", "a", "aa", "B"]) for _ in range(700)).encode()
        cut = rng.randrange(codec.lookahead + 1, len(word))
        ends = lambda ids: set(np.cumsum(codec.sizes[ids]).tolist())
        settled = cut - codec.lookahead
        both = [{e for e in ends(codec.merge(w)) if e <= settled} for w in (word, word[:cut])]
        assert both[0] == both[1]


def test_decoding_joins_characters_over_ids_and_marks_broken_ones(byte_model):
    codec, library, _ = byte_model
    rng = np.random.default_rng(6)
    for _ in range(500):
        ids = rng.integers(0, 50257, rng.integers(0, 12))
        assert codec.decode(ids.astype("<u4").tobytes()) == library.decode(ids.tolist(), skip_special_tokens=False)


def hashed(text):
    return sha256(text.encode()).hexdigest()


def brute_tree(leaves, width):
    """Root of a list of leaves, and the digests beside the way up from each."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([hashed("".join(levels[-1][k: k + width])) for k in range(0, len(levels[-1]), width)])
    sides = []
    for place in range(len(leaves)):
        own = []
        for level in levels[:-1]:
            first = place // width * width
            own.append((level[first:place], level[place + 1: first + width]))
            place //= width
        sides.append(own)
    return levels[-1][0], sides


@pytest.mark.parametrize("width", [2, 3])
def test_manifest_equals_a_tree_built_in_memory(spark, width):
    # One group needs several blocks, one is a single row, and one has no name.
    names = ["hot"] * 5000 + ["single"] + [None] * 7 + [""] * 3 + ["ß"] * 130 + ["z"] * width ** hash_tree.BLOCK_LEVELS
    leaves = [hashed(f"row {k}") for k in range(len(names))]
    changed = [hashed(f"new {k}") if k % 2 else None for k in range(len(names))]
    rows = [(k, s, x, y, "other") for k, (s, x, y) in enumerate(zip(names, leaves, changed))]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, changed_leaf string, place string")
    groups = sorted(set(names), key=lambda s: (s is not None, (s or "").encode()))
    members = {g: [k for k, s in enumerate(names) if s == g] for g in groups}
    trees = {g: brute_tree([leaves[k] for k in members[g]], width) for g in groups}
    root, above = brute_tree([trees[g][0] for g in groups], width)
    found = {r["doc_id"]: r for r in hash_tree.manifest(table.repartition(5), width=width).collect()}
    assert len(found) == len(names)
    for place, group in enumerate(groups):
        for k, own in zip(members[group], trees[group][1]):
            sides = own + above[place]
            proof = [d for before, after in sides for d in before + after]
            again = changed[k] or leaves[k]
            for before, after in sides:
                again = hashed("".join(before) + again + "".join(after))
            row = found[k]
            assert (row["leaf"], row["subroot"], row["root"], row["proof"]) == (leaves[k], trees[group][0], root, proof)
            assert row["changed_root"] == again and (again == root) == (changed[k] is None)
    assert hash_tree.manifest(table.limit(0)).count() == 0


def test_versions_of_a_tree_share_all_nodes_but_the_ones_above_the_change():
    def nodes(node):
        return [node] + [n for child in node.children for n in nodes(child)]

    tree, height = hash_tree.grown([str(k) for k in range(50)], 3)
    before = tree.digest
    version = hash_tree.with_leaf(tree, 17, "new", 3, height)
    own = {id(n) for n in nodes(tree)}
    assert sum(id(n) not in own for n in nodes(version)) == height + 1
    assert tree.digest == before != version.digest
    assert version.digest == hash_tree.climbed("new", hash_tree.beside(tree, 17, 3, height))


def test_document_manifest_finds_the_documents_that_lost_line_ends(spark, odd):
    rows = jobs.document_manifest(spark, odd).join(spark.read.parquet(f"{odd}/documents.parquet"), "doc_id").collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert len({r["root"] for r in rows}) == 1 and not all(r["verified"] for r in rows)
    for r in rows:
        fields = [r[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
        assert r["leaf"] == hashed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))
        assert r["verified"] == (crc32(str(r["doc_id"]).encode()) % 2 == 1 or "\n" not in (r["text"] or ""))


def features(text, longest):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    runs = [" ".join(found[k: k + n]) for n in range(1, longest + 1) for k in range(len(found) - n + 1)]
    return len(found), [crc32(r.encode()) % 10_000 for r in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_count_over_whole_texts(spark, longest):
    rng = random.Random(7)
    words = [f"w{k}" for k in range(60)] + ["Ünit", "42", "É", "A-b"]
    line = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(0, 9)))
    shared = [line() for _ in range(10)]
    texts = ODD_TEXTS + ["\n".join(rng.choice([line(), rng.choice(shared), "x", ""]) for _ in range(rng.randint(0, 9))) for _ in range(300)]
    wanted = [" ".join(rng.choice(words[:9]) for _ in range(30)) + "\nlast w1" for _ in range(20)] + [None]
    own, target = [features(t, longest) for t in texts], [features(t, longest) for t in wanted]
    count = lambda found: np.bincount([b for _, f in found for b in f], minlength=10_000).tolist()
    s, t = count(own), count(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    expected = {}
    for k, (n_words, found) in enumerate(own):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        chance = (int(hashed(f"2024:{k}")[:8], 16) + 0.5) / 2 ** 32
        expected[k] = [len(found), n_words, weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    order = sorted((-v[3], k) for k, v in expected.items() if v[1] >= 20)
    for rank, (_, k) in enumerate(order[: len(order) * 10 // 100]):
        expected[k][4] = rank + 1
    docs = documents(spark, texts)
    goal = spark.createDataFrame([(t,) for t in wanted], "text string")
    sampling = resampling.Sampling(longest_run=longest)
    found = resampling.resample(docs, goal, sampling).collect()
    assert {r["doc_id"]: list(r[1:]) for r in found} == expected and len(found) == len(texts)
    assert resampling.resample(docs.limit(0), goal, sampling).count() == 0
    repeated = docs.unionByName(docs).withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    rows = resampling.resample(repeated, goal.limit(0), sampling).collect()
    assert len(rows) == 2 * len(texts) and all(r["score"] is None and r["rank"] is None for r in rows if r["doc_id"] is None)
