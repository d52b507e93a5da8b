"""Corpus operators on small tables made up here, against plain Python versions
of the same definitions. The tables hold nulls, empty texts, repeated rows and
columns whose names clash with those that operators use."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from pitwall.llm import (
    exact_copies, jobs, language, mixing, near_copies, piece_codec, quality, storage, text_rules, toxicity, training, url_rules,
    web_archive, words,
)

DOCS = "doc_id long, text string, lang string, source string, kept string, _id string, id string, score string"


def documents(spark, texts, sources=None):
    """A table of documents with further columns whose names operators use themselves."""
    rows = [(k, t, "en", sources[k] if sources else "s", "x", "y", "z", "0") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(rng, count, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))


ODD_TEXTS = [None, "", " \n\t", "one", "One two", "a  b\tc", "a b c", "ß ü é\x1cx y", "x " * 30_000, "end"]


def test_words_are_found_and_hashed_by_their_bytes():
    rng = random.Random(1)
    pieces = ["a", "B", "é", " ", "\n", "\t", "\x0b", "\x1c", "\xa0", "ß", "x"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 30))) for _ in range(500)] + ODD_TEXTS
    data, offsets = words.utf8(pa.array(texts, pa.string()))
    found = words.split_words(data, offsets)
    hashes = {}
    for k, text in enumerate(texts):
        own = slice(found.first[k], found.first[k + 1])
        assert [bytes(data[a:b]) for a, b in zip(found.starts[own], found.ends[own])] == (text or "").encode().split()
        for word, value in zip((text or "").encode().split(), found.hashes[own]):
            assert hashes.setdefault(word, value) == value
    assert len(set(hashes.values())) == len(hashes)


def test_piece_ids_equal_the_library_and_decode_to_the_text(spark):
    model = jobs.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(2)
    pieces = list("aeettionshr    \n\t▁.,<>0123é漢字\x00🙂") + ["the", "    ", "ation", "\r\n", " " * 17]
    texts = ODD_TEXTS + ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    rows = piece_codec.round_trip(documents(spark, texts), model).select("doc_id", "piece_ids", "decoded_text").collect()
    assert len(rows) == len(texts)
    for k, ids, decoded in rows:
        expected = library.encode(texts[k] or "")
        assert (ids, decoded) == (expected, library.decode(expected))
    assert piece_codec.round_trip(documents(spark, texts).limit(0), model).count() == 0


def test_exact_copies_keep_the_smallest_id_even_if_hashes_collide(spark):
    texts = ODD_TEXTS + ["a b\nc", "x y", "x  y"] * 20
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(k)
    expected = {(k, min(g), len(g), k == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    docs = documents(spark, texts)
    assert {tuple(r) for r in exact_copies.mark_copies(docs).collect()} == expected
    collide = lambda text: F.substring(F.md5(text), 1, 1)
    assert {tuple(r) for r in exact_copies.mark_copies(docs, content_hash=collide).collect()} == expected
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(g) for g in groups.values()}
    assert exact_copies.mark_copies(docs.limit(0)).count() == 0


def similar_groups(texts):
    """Smallest id reachable over pairs of texts that share 75% of their runs of five words."""
    sets = []
    for text in texts:
        own = [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in
               re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        width = min(5, len(own))
        sets.append({tuple(own[k: k + width]) for k in range(len(own) - width + 1)} if own else set())
    groups = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and groups[a] != groups[b]:
                low, high = sorted((groups[a], groups[b]))
                groups = [low if g == high else g for g in groups]
    return [len(s) for s in sets], groups


def near_copy_texts():
    rng = random.Random(3)
    texts = list(ODD_TEXTS) + ["ONE", "one two", "a b c d", "a b c d e"]
    shared = sentence(rng, 25)
    for _ in range(12):
        origin = sentence(rng, rng.choice([8, 30, 200])).split()
        for _ in range(6):
            changed = list(origin)
            for _ in range(rng.randint(0, 1 + len(origin) // 40)):
                changed[rng.randrange(len(changed))] = f"n{rng.randrange(50)}"
            texts.append(" ".join(changed))
        texts.append(shared + " " + sentence(rng, 20))
    return texts


def test_near_copies_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    texts = near_copy_texts()
    sizes, groups = similar_groups(texts)
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in near_copies.near_copies(docs).collect()}
    assert [rows[k].n_shingles for k in range(len(texts))] == sizes
    assert [rows[k].component_id for k in range(len(texts))] == groups
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())
    assert near_copies.near_copies(docs.limit(0)).count() == 0
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(groups))


def test_short_near_copies_are_found_among_texts_that_begin_alike(spark):
    rng = random.Random(11)
    texts = []
    for group in range(40):
        opening = " ".join(f"o{group}x{k}" for k in range(6))
        ends = [f"{opening} e{rng.randrange(10**9)}" for _ in range(100)]
        texts += ends + [f"{e} more" for e in ends[:40]]
    rng.shuffle(texts)
    place = {t: k for k, t in enumerate(texts)}
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(documents(spark, texts)).collect()}
    # Three of four word runs are shared with the longer text, and two of four with all others of the group.
    for text, k in place.items():
        other = place.get(f"{text} more", place.get(text.removesuffix(" more"), k))
        assert found[k] == min(k, other)


def test_every_text_of_a_repeated_id_is_compared(spark):
    rng = random.Random(12)
    first, second, third = (sentence(rng, 60, 10**6) for _ in range(3))
    rows = [(5, first), (5, second), (6, f"{first} x"), (7, f"{second} y"), (8, third), (2, third), (8, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {(r.doc_id, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert found == {(5, 5), (6, 5), (7, 5), (8, 2), (2, 2)}


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 7)
    rng = random.Random(4)
    origin = sentence(rng, 60).split()
    texts = []
    for _ in range(40):
        changed = list(origin)
        for _ in range(rng.randint(0, 3)):
            changed[rng.randrange(60)] = f"n{rng.randrange(900)}"
        texts.append(" ".join(changed))
    rows = near_copies.near_copies(documents(spark, texts)).collect()
    assert [r.component_id for r in sorted(rows)] == similar_groups(texts)[1]


def test_texts_outside_the_main_group_of_a_cluster_meet_all_others(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 6)
    rng = random.Random(14)
    texts = []
    for copies in (40, 9, 9, 1, 1, 1):
        origin = sentence(rng, 60, 10**6).split()
        for _ in range(copies):
            origin[rng.randrange(60)] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(origin))
    rng.shuffle(texts)
    sizes, groups = similar_groups(texts)
    cluster = spark.createDataFrame([(0, k, n) for k, n in enumerate(sizes)], "component long, id long, n long")
    links = near_copies._links_in_clusters(documents(spark, texts).select(F.col("doc_id").alias("id"), "text"), cluster)
    found = {r.id: r.component for r in near_copies.connected_components(links).collect()}
    assert [found.get(k, k) for k in range(len(texts))] == groups


def test_work_grows_with_the_texts_and_not_with_their_pairs(spark, monkeypatch):
    work = []
    compare = near_copies._links_at_work
    monkeypatch.setattr(near_copies, "_links_at_work", lambda rows, pieces: work.append(pieces.count()) or compare(rows, pieces))
    rng = random.Random(15)
    passage, template = sentence(rng, 30, 10**6), sentence(rng, 60, 10**6)
    unlike = [f"{passage} {sentence(rng, 30, 10**6)}" for _ in range(20_000)]
    pages = [f"{template} page {k}" for k in range(4_000)]
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(documents(spark, unlike + pages)).collect()}
    assert all(found[k] == min(k, len(unlike)) for k in range(len(found)))
    assert sum(work) < 1.1 * len(pages)


def test_register_estimate_is_close_to_the_similarity():
    rng = np.random.default_rng(5)
    runs = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    for shared in (0, 1000, 2000, 2800):
        a, b = np.unique(runs[:2900]), np.unique(np.concatenate([runs[2900 - shared: 2900], runs[2900:]]))
        truth = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        sketch = [near_copies.registers(s)[None] for s in (a, b)]
        assert abs(near_copies.estimate(*sketch, (np.array([len(a)]), np.array([len(b)])))[0] - truth) < 0.18


def test_url_rules(spark):
    urls = {
        "http://a.example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://EXAMPLE.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "x://www.b.com/de/": ("www.b.com", "/de/", "com/de/", "block"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://example.net?u=http://example.org/es/": ("example.net", "", None, "allow"),
    }
    rows = [(k, u, "clash", "clash") for k, u in enumerate(urls)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string, host string")
    found = sorted(tuple(r) for r in url_rules.judge_urls(pages, url_rules.rule_table(spark)).select(
        "page_id", "host", "path", F.coalesce("rule", F.lit("-")), "verdict").collect())
    expected = sorted((k, h, p, r or "-", v) for k, (h, p, r, v) in enumerate(urls.values())) * 2
    assert found == sorted(expected)
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark)).count() == 0


def test_url_rules_tell_colliding_hashes_apart_and_read_long_hosts(spark):
    many = [(f"h{k}.org/{k % 7}/", "block") for k in range(40)] + [("org/", "allow")]
    urls = [f"http://a.h{k}.org/{k % 7}/x" for k in range(40)] + ["http://" + "a." * 20_000 + "h3.org/3/x", "http://h3.org/4/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for digits in (1, 8):
        found = url_rules.judge_urls(pages, url_rules.rule_table(spark, many), hash_digits=digits)
        assert {r.page_id: r.rule for r in found.collect()} == {k: f"h{k}.org/{k % 7}/" for k in range(40)} | {40: "h3.org/3/", 41: "org/"}
    assert url_rules.judge_urls(pages, url_rules.rule_table(spark, [("org", "block")])).where("verdict = 'allow'").count() == 42


def test_mixed_documents_come_by_shard_and_repeated_ids_stay_apart(spark):
    rng = random.Random(12)
    docs = documents(spark, [sentence(rng, 30) for _ in range(200)], [rng.choice("ab") for _ in range(200)])
    pieces = mixing.mix_sources(docs, block_words=50).where("words > 0").collect()
    first = {}
    for r in sorted(pieces, key=lambda r: r.from_word):
        first.setdefault((r.doc_id, r.round), (r.shard, r.place))
    where = {}
    for (doc, _), place in first.items():
        where.setdefault(doc, []).append(place)
    order = [r.doc_id for r in mixing.mixed_documents(docs, block_words=50).collect()]
    known = [where[doc] for doc in order]
    assert all(any(a <= b for a in one for b in other) for one, other in zip(known, known[1:])) and len(set(order)) > 100
    assert {r.doc_id: r.shards for r in mixing.document_use(mixing.mix_sources(docs, block_words=50)).collect()} == {
        k: sorted({r.shard for r in pieces if r.doc_id == k}) for k in range(200)}
    twice = docs.withColumn("doc_id", F.col("doc_id") % 100)
    used = mixing.document_use(mixing.mix_sources(twice, block_words=50)).collect()
    assert len(used) == 200 and all(r.taken <= 2 * r["size"] for r in used)


def test_mix_takes_each_source_up_to_its_target(spark):
    rng = random.Random(6)
    texts = ODD_TEXTS[:8] + [sentence(rng, rng.randint(1, 300)) for _ in range(300)]
    sources = [rng.choice(["a", "b", "c", "c", "c", "d", None]) for _ in texts]
    docs = documents(spark, texts, sources)
    pieces = mixing.mix_sources(docs, block_words=50).cache()
    used = mixing.document_use(pieces).collect()
    assert len(used) == len(texts)
    sizes = [len((t or "").encode().split()) for t in texts]
    # Plain version: share the rest by weight among the sources below their limit, until none is above it.
    total = Counter()
    for source, size in zip(sources, sizes):
        total[source] += size
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, open_sources = {}, set(order)
    while open_sources:
        rest = 1.5 * sum(sizes) - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * total[s]}
        target |= {s: 2 * total[s] for s in full} if full else share
        open_sources = open_sources - full if full else set()
    taken = Counter()
    for row in used:
        source = sources[row.doc_id]
        assert row.size == sizes[row.doc_id] and row.taken <= 2 * row.size and row.source_size == total[source]
        assert row.target == pytest.approx(target[source])
        taken[source] += row.taken
    assert all(taken[s] == int(target[s] + 1e-6) for s in order)
    again = mixing.mix_sources(docs.repartition(7), block_words=50)
    assert sorted(map(tuple, mixing.document_use(again).collect())) == sorted(map(tuple, used))
    shards = [r[0] for r in pieces.where("words > 0").groupBy("shard").agg(F.sum("words")).select("sum(words)").collect()]
    assert len(shards) == mixing.SHARDS and max(shards) < 2 * min(shards)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_hypergeometric_draws_follow_the_distribution(spark):
    draw = mixing.hypergeometric(F.lit(30).cast("long"), F.lit(100).cast("long"), F.lit(50).cast("long"), mixing.uniform(F.col("id")))
    counts = [r[0] for r in spark.range(4000).select(draw).collect()]
    variance = 50 * 0.3 * 0.7 * 50 / 99
    assert abs(np.mean(counts) - 15) < 4 * (variance / 4000) ** 0.5 and abs(np.var(counts) / variance - 1) < 0.15


def test_text_rules_measure_like_plain_python(spark):
    rng = random.Random(7)
    phrase = "the same eight words come back again here now"
    texts = ODD_TEXTS + [f"{phrase} {sentence(rng, 5)}\n{phrase}\n{phrase}\n\n", "# a|b <c>\n" * 4]
    rows = {r.doc_id: r for r in text_rules.judge_texts(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        raw = (text or "").encode()
        own = raw.split()
        runs = [tuple(own[i: i + 8]) for i in range(len(own) - 7)]
        seen = Counter(runs)
        repeated = {i + j for i, run in enumerate(runs) if seen[run] > 1 for j in range(8)}
        lines = [line for line in raw.split(b"\n") if line.split()]
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(len(w.decode()) for w in own), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(own) < 20 or 100 * len(repeated) > 30 * len(own)) and (r.kept <= (not r.base_failed))
    assert text_rules.judge_texts(documents(spark, texts).limit(0)).count() == 0


def test_text_rules_reject_text_unlike_its_language(spark):
    rng = random.Random(8)
    plain = [" ".join(rng.choice("the of and to it is house tree river walk green".split()) for _ in range(120)) for _ in range(60)]
    shouted = " ".join(f"{rng.choice(['HOUSE', 'TREE', 'RIVER'])}{rng.randrange(99)}!!" for _ in range(120))
    rows = {r.doc_id: r.kept for r in text_rules.judge_texts(documents(spark, [*plain, shouted])).collect()}
    assert not rows.pop(60) and all(rows.values())


def test_text_rules_keep_languages_without_a_word_list(spark):
    rng = random.Random(9)
    words = {
        "russian": "дом дерево река идти зелёный мы они вчера было очень хорошо потому что дети вода",
        "greek": "σπίτι δέντρο ποτάμι και το είναι χθες ήταν πολύ καλά γιατί παιδιά νερό μέρα",
        "arabic": "بيت شجرة نهر في من على كان أمس جدا لأن الأطفال ماء يوم جميل",
        "polish": "dom drzewo rzeka i jest było wczoraj bardzo dobrze ponieważ dzieci woda słońce dzień",
    }
    speak = lambda own: " ".join(rng.choice(own.split()) + rng.choice(["", "", "", "", ",", "."]) for _ in range(120))
    english = "the of and to it is house tree river walk green yesterday was very good because children"
    texts = [speak(english) for _ in range(60)] + [speak(own) for own in words.values() for _ in range(12)]
    garbled = ["".join(rng.choice("абвгд#$%&|<>0123456789!?") + rng.choice(" ") * (k % 4 == 0) for k in range(600)) for _ in range(2)]
    garbled += [" ".join(f"{rng.choice(english.split()).upper()}{rng.randrange(99)}|#" for _ in range(120))]
    rows = {r.doc_id: r for r in text_rules.judge_texts(documents(spark, texts + garbled)).collect()}
    assert all(rows[k].kept for k in range(len(texts)))
    assert not any(rows[len(texts) + k].kept for k in range(len(garbled)))


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n" * 60  # made up to look like a record's start
    rows = [(1, "http://a.b/c?d", long), (5, "http://a.b/e", long), (3, "http://x.y", long), (2, "http://a.b", "short"),
            (4, "http://a.b", "short"), (6, None, None), (7, "bad\r\nurl", ""), (7, "bad\r\nurl", "")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, response string")
    web_archive.write_pages(pages, str(tmp_path / "archive"))
    captures = web_archive.assemble_captures(web_archive.read_records(spark, str(tmp_path / "archive")))
    found = {}
    for r in web_archive.stored_payloads(captures).collect():
        assert r.request and r.metadata and r.response.complete
        page = int(r.metadata.fields["page-id"])
        found[page] = (r.response.type, int(r.full.metadata.fields["page-id"]), r.full.payload_bytes, r.full.payload_digest)
        if r.response.type == "response":
            assert bytes(r.response.payload).decode() == {k: h or "" for k, _, h in rows}[page]
    assert len(found) == captures.count() == 7
    for page, _, html in rows:
        body = (html or "").encode()
        holder = 5 if html == long else page
        assert found[page] == ("response" if holder == page else "revisit", holder, len(body), hashlib.sha1(body).hexdigest())
    web_archive.write_pages(pages.limit(0), str(tmp_path / "empty"))
    assert web_archive.read_records(spark, str(tmp_path / "empty")).count() == 0


def test_archived_pages_name_the_page_that_holds_their_payload(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()
    bodies = {r.page_id: (r.html or "").encode() for r in pages}
    holder = {}
    for page, body in bodies.items():
        holder[body] = max(page, holder.get(body, page))
    expected = set()
    for page, body in bodies.items():
        again = len(body) >= web_archive.LEAST_SHARED_BYTES and holder[body] != page
        expected.add((page, len(body), hashlib.sha1(body).hexdigest(), "revisit" if again else "response", holder[body] if again else None))
    rows = jobs.archived_pages(spark, odd).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(rows) == len(pages) and set(map(tuple, rows)) == expected


def test_common_payloads_are_found_without_their_bodies(spark, tmp_path, monkeypatch):
    # Half of all pages hold one payload. The table of repeated payloads has one row, and no body is grouped or shuffled by payload.
    sides = []
    monkeypatch.setattr(web_archive, "stored_side", lambda df, label: sides.append(storage.stored_side(df, label)) or sides[-1])
    pages = spark.range(2000).select(F.col("id").alias("page_id"), F.lit("http://a.b").alias("url"), F.when(
        F.col("id") % 2 == 0, F.repeat(F.lit("same "), F.lit(300))).otherwise(F.repeat(F.concat("id", F.lit(" ")), F.lit(400))).alias("html"))
    web_archive.write_pages(pages, str(tmp_path / "archive"))
    assert [r.stored.id for r in sides[0].collect()] == [1998]
    kinds = web_archive.read_records(spark, str(tmp_path / "archive"), with_payload=False).groupBy("type").count().collect()
    assert {r.type: r["count"] for r in kinds} == {"response": 1001, "revisit": 999, "request": 2000, "metadata": 2000}


def test_no_record_is_lost_where_a_read_buffer_ends(spark, tmp_path):
    # Made-up records. Each file is shifted by one byte, so buffers end at every place between two records.
    record = "WARC/1.1\r\nWARC-Type: metadata\r\nWARC-Record-ID: {}\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    end = "\r\n" * 2
    for shift in range(100):
        blocks = ["x" * shift + end, *[end] * 1600]
        with gzip.open(tmp_path / f"{shift}.gz", "wt", newline="", compresslevel=1) as file:
            file.writelines(record.format(f"{shift}-{k:04d}", len(block), block) for k, block in enumerate(blocks))
    found = web_archive.read_records(spark, str(tmp_path)).where("complete").select("record_id").distinct()
    assert found.count() == 100 * 1601


def test_payload_of_nothing_but_separators_is_read_back(spark, tmp_path):
    body = "\r\n\r\nWARC/1." * 100  # made up to look like the starts of records
    pages = spark.createDataFrame([(1, "http://a.b", body), (2, "http://a.b/c", "x")], "page_id long, url string, html string")
    web_archive.write_pages(pages, str(tmp_path / "archive"))
    records = web_archive.read_records(spark, str(tmp_path / "archive")).collect()
    assert len(records) == 6 and all(r.complete for r in records)
    assert {bytes(r.payload).decode() for r in records if r.type == "response"} == {body, "x"}


def test_captures_follow_links_in_either_direction(spark):
    rows = [("response", "r1", "q1"), ("request", "q1", None), ("metadata", "m1", "q1"), ("response", "r2", None),
            ("request", "q2", "r2"), ("metadata", "m2", "q2"), ("request", "q3", None)]
    records = spark.createDataFrame(rows, "type string, record_id string, concurrent_to string").withColumn("payload", F.lit(None).cast("binary"))
    captures = web_archive.assemble_captures(records).select("capture_id", "request.record_id", "metadata.record_id").collect()
    assert {tuple(r) for r in captures} == {("r1", "q1", "m1"), ("r2", "q2", "m2"), ("q3", "q3", None)}


@pytest.fixture(scope="module")
def labelled(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    return docs, spark.read.parquet(f"{sf01}/labels.parquet"), sf01


def test_language_on_held_out_documents(spark, labelled):
    docs, _, folder = labelled
    rows = jobs.document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    odd = documents(spark, [None, "", "12 34!", "the house"])
    model = language.fit(["the house and the tree"] * 20 + ["das haus und der baum"] * 20, ["en"] * 20 + ["de"] * 20)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict(odd, model).collect()}
    assert [found[k] for k in range(3)] == [("und", 0.0)] * 3 and found[3][0] == "en" and 0 <= found[3][1] <= 1
    assert {r.lang_pred for r in language.predict(odd, language.train(odd.limit(0), F.lit(True))).collect()} == {"und"}


def test_quality_on_held_out_documents(spark, labelled):
    _, labels, folder = labelled
    rows = jobs.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93
    odd = quality.measured(documents(spark, ODD_TEXTS).drop("score"))
    assert {r.score for r in quality.score_quality(odd, quality.train(odd, labels.limit(0))).collect()} == {0.5}


def test_isotonic_shares_rise():
    shares = quality.isotonic(np.arange(5), np.array([0, 3, 1, 4, 3]), np.array([4, 4, 4, 4, 4]))
    assert shares.tolist() == [0, 0.5, 0.5, 0.875, 0.875]


def test_toxicity_finds_insults_wherever_they_stand(spark):
    rng = random.Random(9)  # "zonk" and "flub" are made-up insults
    texts, marks = [], []
    for k in range(900):
        body = sentence(rng, 60).split()
        if k % 6 == 0:
            body.insert(rng.randrange(60), rng.choice(["zonk", "flub"]))
        texts.append(" ".join(body))
        marks.append(int(k % 6 == 0))
    model = toxicity.fit(texts[:700], marks[:700])
    far = "w1 " * 150_000 + "Zonk!"
    docs = documents(spark, [*texts[700:], None, "", "...", far])
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(scores[k] >= toxicity.THRESHOLD) == bool(m) for k, m in enumerate(marks[700:])]) > 0.97
    assert [scores[k] for k in (200, 201, 202)] == [0, 0, 0] and scores[203] >= toxicity.THRESHOLD
    assert toxicity.fit(["a b"], [0]) is None and toxicity.drop_toxic(docs, None).count() == docs.count()


def test_toxicity_learns_from_every_labelled_document(spark):
    # "zonk" is a made-up insult. Eight documents share each of the words "own0", "own1" and so on.
    count = 12_000
    docs = spark.range(count).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("own"), F.floor(F.col("id") / 8), F.when(F.col("id") % 6 == 0, " said zonk to all").otherwise(" said hello to all")).alias("text"))
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 6 == 0).cast("int").alias("toxic")))
    own = toxicity._words(pa.array([f"own{k}" for k in range(count // 8)]))[0]
    assert (model.rows(own) == len(model.known)).sum() < 10
    scores = model.scores(pa.array(["she said zonk to all", "she said hello to all", "", None]))
    assert scores[0] >= toxicity.THRESHOLD > scores[1] and list(scores[2:]) == [0, 0]


def test_toxicity_bounds_the_words_it_knows(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARE_DOCUMENTS", 400)
    monkeypatch.setattr(toxicity, "WORD_BITS", 8)
    # "zonk" is a made-up insult. Each of the words "own0", "own1" and so on stands in two documents.
    docs = spark.range(2400).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("own"), F.col("id") % 1200, F.when(F.col("id") % 6 == 0, " said zonk to all").otherwise(" said hello to all")).alias("text"))
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 6 == 0).cast("int").alias("toxic")))
    assert model.unused_bits == toxicity.HASH_BITS - 8 and len(model.known) <= 1 << 8
    scores = model.scores(pa.array(["she said zonk to all", "she said hello to all"]))
    assert scores[0] >= toxicity.THRESHOLD > scores[1]


def test_counts_of_word_runs_reach_the_driver_as_one_byte_each(spark):
    common, rare = "one two three four five", "six seven eight nine ten"
    levels = near_copies.bucket_levels(documents(spark, [common] * 40 + [rare] * 3 + ["", None]))
    bucket = lambda text: words.mix(near_copies.word_runs(pa.array([text]))[0])[0] >> np.uint64(64 - near_copies.BUCKET_BITS)
    assert levels.nbytes == 1 << near_copies.BUCKET_BITS
    assert levels[bucket(common)] > levels[bucket(rare)] > 0 and np.count_nonzero(levels) == 2


def test_held_out_rows_follow_the_checksum_of_the_id(spark):
    import zlib

    rows = spark.range(50).select("id", training.held_out("id", 4, 2).alias("h")).collect()
    assert [r.h for r in rows] == [zlib.crc32(str(r.id).encode()) % 4 == 2 for r in rows]


def test_pipeline_stages_keep_the_columns_and_act(spark, sf001):
    import corpus_pipeline

    docs = start = spark.read.parquet(f"{sf001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == start.columns
    assert os.environ["TOKENIZER_DIR"] and corpus_pipeline.run(spark, sf001).where("size(piece_ids) > 0").count() > 0


def test_only_small_tables_are_sent_to_every_executor(spark, monkeypatch):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    sent = lambda side: "BroadcastHashJoin" in spark.range(9).hint("merge").join(side, "id")._jdf.queryExecution().executedPlan().toString()
    try:
        spark.conf.set(limit, "10m")
        small = storage.stored_side(spark.range(100), "small-side")
        assert int(spark.conf.get(limit)) == storage.MOST_AUTO_BROADCAST_BYTES
        spark.conf.set(limit, "-1")
        monkeypatch.setattr(storage, "MOST_BROADCAST_ROWS", 50)
        large = storage.stored_side(spark.range(100), "large-side")
        assert spark.conf.get(limit) == "-1"
        assert sent(small) and not sent(large)
    finally:
        spark.conf.set(limit, before)
