"""Near-duplicate texts: documents that share at least 75% of their word runs.

A document's set holds its distinct runs of five words. Equal sets are joined
first, so that any number of copies counts as one from then on. Each set is then
summed up in a sketch of 128 registers. The hashes of its word runs are dealt to
the registers; a register keeps its smallest hash, shortened to the number of
leading zeros and a few bits that follow. Sets that agree in a band of four
neighbouring registers are candidates, and those whose estimated similarity is
far too low are dropped. The estimate allows for registers that agree by chance.

In a band, each set meets only the two at its ends. Where one of them is unlike it,
all sets that met them also meet others on their rarest word runs: two sets that
share 75% of their runs share one of the rarest quarter, whatever they have in common
with the rest.

What remains falls into clusters. Within each, documents are compared on their
full sets. A large cluster is cut into blocks, so no task ever holds all of it. Each
block is compared in itself and with the cluster's first document, which connects
most pages made from one template. Only documents outside the largest group that
emerges meet the other blocks. A task returns no more links than it takes to
connect the documents it saw.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.storage import stored, stored_side
from pitwall.llm.words import mix, slices, split_words, utf8, window_hashes

RUN_WORDS = 5
PERCENT = 75
REGISTERS = 128
BAND = 4
ZERO_BITS, EXTRA_BITS = 6, 10
#: Documents pass on to the full comparison from this estimated similarity on,
#: five standard errors below the one asked for.
LEAST_ESTIMATE = 0.55
#: Texts, and word runs, that are compared as one block.
BLOCK, BLOCK_RUNS = 400, 1 << 20
#: Word runs are ranked by how often their bucket occurs. Any ranking finds every pair; a good one meets few others.
BUCKET_BITS = 21
#: Counts of buckets reach the tasks as one byte each, put together for this many neighbouring buckets at a time.
LEVELS_TOGETHER = 1 << 15
#: Up to this many sets with a rare run in common are paired one by one; more go into one cluster as they are.
MOST_PAIRED = 50
#: Registers that fall together blur the estimate of sets this small, so it is not used for them.
SMALL_SET = 16


def word_runs(texts: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct word runs. A text of fewer words is one run."""
    data, offsets = utf8(texts)
    words = split_words(data, offsets, ignore_case=True)
    sets = []
    for first, last in zip(words.first[:-1], words.first[1:]):
        width = min(RUN_WORDS, last - first)
        runs = window_hashes(words.hashes[first:last], width) if width else words.hashes[:0]
        sets.append(np.unique(runs + np.uint64(width)))
    return sets


def registers(runs: np.ndarray) -> np.ndarray:
    """The sketch of a set: for each register 1 + zeros and extra bits of its smallest hash, or 0 if it is empty."""
    mixed = mix(runs)
    place = (mixed >> np.uint64(57)).astype(np.int64)
    rest = (mixed << np.uint64(7)) | np.uint64(127)
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(smallest, place, rest)
    filled = np.zeros(REGISTERS, dtype=bool)
    filled[place] = True
    # The exponent of a float is the position of the highest bit; the bits after it come next.
    high = np.minimum(np.frexp(smallest.astype(np.float64))[1], 64)
    zeros = np.minimum(64 - high, (1 << ZERO_BITS) - 1).astype(np.uint64)
    after = (smallest << (zeros + np.uint64(1))) >> np.uint64(64 - EXTRA_BITS)
    return np.where(filled, (zeros << np.uint64(EXTRA_BITS)) + after + np.uint64(1), 0).astype(np.int32)


def bands(sketch: np.ndarray) -> np.ndarray:
    """Hashes of the bands of a sketch. An empty register borrows from the next filled one, and notes how far it lies."""
    filled = np.flatnonzero(sketch)
    ahead = np.searchsorted(filled, np.arange(REGISTERS))
    source = filled[ahead % len(filled)]
    steps = (source - np.arange(REGISTERS)) % REGISTERS
    values = mix(sketch[source].astype(np.uint64) + (steps.astype(np.uint64) << np.uint64(32)))
    grouped = values.reshape(-1, BAND)
    keys = np.arange(len(grouped), dtype=np.uint64)
    for k in range(BAND):
        keys = mix(keys + grouped[:, k])
    return keys.view(np.int64)


def chance_matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Expected share of registers in which two unrelated sets of ``a`` and ``b`` runs agree."""
    a, b = np.maximum(a, 1) / REGISTERS, np.maximum(b, 1) / REGISTERS
    level = np.arange(1 << ZERO_BITS)[:, None]
    low, high = 2.0 ** -(level + 1), 2.0 ** -level
    return (low * 2.0 ** -EXTRA_BITS * a * b / (a + b) * (np.exp(-(a + b) * low) - np.exp(-(a + b) * high))).sum(axis=0)


def estimate(left: np.ndarray, right: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated similarity of each row of sketches with the same row of others."""
    used = ((left > 0) | (right > 0)).sum(axis=1)
    same = ((left == right) & (left > 0)).sum(axis=1)
    chance = chance_matches(*sizes) * REGISTERS
    return np.clip((same - chance) / np.maximum(used - chance, 1), 0, 1)


def _sketch(batches):
    for batch in (b.slice(*part) for b in batches for part in slices(b.column("text"))):
        sets = word_runs(batch.column("text"))
        digests = [s.tobytes() for s in map(lambda r: np.array([r.sum(dtype=np.uint64), mix(r).sum(dtype=np.uint64)]), sets)]
        sketches = [registers(s) if len(s) else np.zeros(REGISTERS, np.int32) for s in sets]
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
            pa.array([s.astype(np.uint16).tobytes() for s in sketches], pa.binary()),
        ], names=["id", "n_shingles", "digest", "sketch"])


def _bands(sketches: pa.Array) -> pa.Array:
    rows = np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS).astype(np.int32)
    keys = [bands(r) for r in rows]
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (REGISTERS // BAND)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64)))


def _estimate(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
    rows = [np.frombuffer(b"".join(c.to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS) for c in (a, b)]
    return pa.array(estimate(*rows, (size_a.to_numpy(), size_b.to_numpy())))


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all documents which similar pairs connect, on full sets.

    The search walks from document to document; each is compared with all that
    nothing has reached yet, so the work shrinks as groups are found.
    """
    sizes = np.array([len(s) for s in sets])
    runs, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_run = np.argsort(column, kind="stable")
    run_start = np.searchsorted(column[by_run], np.arange(len(runs) + 1))
    doc_start = np.concatenate([[0], np.cumsum(sizes)])
    holders = owner[by_run]
    unseen = np.ones(len(sets), dtype=bool)
    links = []
    for root in range(len(sets)):
        if not unseen[root]:
            continue
        unseen[root] = False
        waiting = [root]
        while waiting and unseen.any():
            doc = waiting.pop()
            own = column[doc_start[doc]: doc_start[doc + 1]]
            starts, counts = run_start[own], run_start[own + 1] - run_start[own]
            picks = np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
            shared = np.bincount(holders[picks], minlength=len(sets))
            near = np.flatnonzero(unseen & (100 * shared >= percent * (sizes + sizes[doc] - shared)))
            unseen[near] = False
            links.extend((int(ids[doc]), int(ids[n])) for n in near)
            waiting.extend(near.tolist())
    return links


def _compare(table: pa.Table) -> pa.Table:
    """Links among the documents of each piece of work in a task's share."""
    frame = table.select(["work", "id"]).to_pandas()
    sets = word_runs(table.column("text"))
    frame["runs"] = [hash(s.tobytes()) for s in sets]
    found = []
    for _, rows in frame.groupby("work"):
        rows = rows.drop_duplicates(["id", "runs"])
        if len(rows) > 1:
            found.extend(spanning_links(rows["id"].to_numpy(), [sets[k] for k in rows.index]))
    return pa.Table.from_pandas(pd.DataFrame(found, columns=["a", "b"], dtype="int64"), preserve_index=False)


def _pairs_in_bands(sets: DataFrame) -> DataFrame:
    """Each set with the smallest and the largest id of every band it shares with others."""
    keyed = sets.select("id", F.explode(F.arrow_udf(_bands, "array<long>")("sketch")).alias("band"))
    ends = keyed.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    met = keyed.join(ends, "band").select("id", F.explode(F.array("low", "high")).alias("other")).where("id <> other")
    return met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _count_buckets(batches):
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    for batch in (b.slice(*part) for b in batches for part in slices(b.column("text"))):
        for runs in word_runs(batch.column("text")):
            np.add.at(counts, mix(runs) >> np.uint64(64 - BUCKET_BITS), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["bucket", "n"])


def _levels(table: pa.Table) -> pa.Table:
    """For one range of buckets a byte each, which grows with the logarithm of the bucket's count."""
    buckets, counts = (table.column(c).to_numpy() for c in ("bucket", "n"))
    levels = np.zeros(LEVELS_TOGETHER, dtype=np.uint8)
    levels[buckets % LEVELS_TOGETHER] = np.minimum(8 * np.log2(counts), 255)
    return pa.table({"first": pa.array([buckets[0] // LEVELS_TOGETHER * LEVELS_TOGETHER], pa.int32()), "levels": [levels.tobytes()]})


def bucket_levels(texts: DataFrame) -> np.ndarray:
    """How common each bucket of word runs is. The driver receives two megabytes at the most, for any number of texts."""
    counts = texts.select("text").mapInArrow(_count_buckets, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    together = counts.groupBy(F.floor(F.col("bucket") / LEVELS_TOGETHER).alias("part")).applyInArrow(_levels, "first int, levels binary")
    levels = np.zeros(1 << BUCKET_BITS, dtype=np.uint8)
    for row in together.collect():
        levels[row["first"]: row["first"] + LEVELS_TOGETHER] = np.frombuffer(row["levels"], dtype=np.uint8)
    return levels


def rarest_runs(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of a set of which any set that shares ``PERCENT`` of its runs has at least one among its own rarest."""
    most = len(runs) - -(-PERCENT * len(runs) // 100) + 1
    return runs[np.lexsort((runs, counts[mix(runs) >> np.uint64(64 - BUCKET_BITS)]))[:most]]


def _rarest(counts: np.ndarray):
    def pick(batches):
        for batch in (b.slice(*part) for b in batches for part in slices(b.column("text"))):
            picked = [rarest_runs(r, counts) for r in word_runs(batch.column("text"))]
            ids = np.repeat(batch.column("id").to_numpy(), [len(r) for r in picked])
            runs = np.concatenate(picked) if picked else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(runs.view(np.int64))], names=["id", "run"])

    return pick


def _doubtful(judged: DataFrame) -> DataFrame:
    """Ids of sets that met an unlike one, and of all that met those."""
    unlike = judged.where("not near").select(F.explode(F.array("a", "b")).alias("a")).distinct()
    both = judged.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")
    return both.join(unlike, "a").select(F.explode(F.array("a", "b")).alias("id")).distinct()


def _pairs_on_rare_runs(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of texts that share one of their rarest runs, and links that join those with a run too many share."""
    keyed = texts.mapInArrow(_rarest(bucket_levels(texts)), "id long, run long")
    groups = keyed.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("low")).where("n > 1")
    shared = stored(keyed.join(groups, "run"), "near-rare-runs")
    few = shared.where(F.col("n") <= MOST_PAIRED)
    pairs = few.select("run", F.col("id").alias("a")).join(few.select("run", F.col("id").alias("b")), "run").where("a < b")
    many = shared.where((F.col("n") > MOST_PAIRED) & (F.col("id") != F.col("low")))
    return pairs.select("a", "b").distinct(), many.select(F.col("low").alias("a"), F.col("id").alias("b")).distinct()


def _blocks_for(rows, runs):
    """How many blocks hold this many rows and word runs."""
    return F.ceil(F.greatest(rows / BLOCK, runs / BLOCK_RUNS)).cast("int")


def _links_at_work(rows: DataFrame, work: DataFrame) -> DataFrame:
    """Links found by comparing the texts of each piece of ``work`` (``id``, ``n`` word runs, ``piece``)."""
    work = stored_side(work.select("id", "n", F.xxhash64("piece").alias("work")), "near-work")
    count, runs = work.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    tasks = 1 + max(count // (2 * BLOCK), runs // (2 * BLOCK_RUNS))
    return stored(rows.join(work.drop("n"), "id").withColumn("task", F.pmod("work", F.lit(tasks))).groupBy("task").applyInArrow(
        _compare, "a long, b long"), "near-links")


def _links_in_clusters(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links that connect all similar texts of each cluster (``component``, ``id``, ``n`` word runs)."""
    count = lambda condition: (F.count_if(condition), F.sum(F.when(condition, F.col("n")).otherwise(0)))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    upto = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)

    # Each block is compared in itself and with the cluster's first text.
    sizes = clusters.groupBy("component").agg(_blocks_for(*count(F.lit(True))).alias("blocks"))
    sized = clusters.join(sizes, "component")
    first = F.col("id") == F.col("component")
    work = sized.withColumn("block", F.explode(F.when(first, upto("blocks")).otherwise(F.array(own("blocks")))))
    links = _links_at_work(rows, work.withColumn("piece", F.struct("component", "block")))
    large = sized.where("blocks > 1").drop("blocks")
    if large.isEmpty():
        return links

    # Most texts of a large cluster are now in one group. Only the others can have links left to find.
    groups = connected_components(links).select("id", F.col("component").alias("group"))
    grouped = stored(large.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id")), "near-groups")
    main = grouped.groupBy("component", "group").agg(F.count(F.lit(1)).alias("size")).groupBy("component").agg(
        F.max_by("group", F.struct("size", "group")).alias("main"))
    parted = grouped.join(main, "component").withColumn("other", F.col("group") != F.col("main"))
    parts = parted.groupBy("component").agg(
        _blocks_for(*count(F.col("other"))).alias("others"), _blocks_for(*count(~F.col("other"))).alias("mains")).where("others > 0")
    piece = lambda kind, i, j: F.struct(F.lit(kind).alias("kind"), F.col("component"), i.alias("i"), j.alias("j"))
    with_main = F.transform(upto("mains"), lambda k: piece("main", own("others"), k))
    with_others = F.transform(F.filter(upto("others"), lambda k: k != own("others")), lambda k: piece(
        "others", F.least(own("others"), k), F.greatest(own("others"), k)))
    from_main = F.transform(upto("others"), lambda k: piece("main", k, own("mains")))
    work = parted.join(parts, "component").select("id", "n", F.explode(
        F.when(F.col("other"), F.concat(with_main, with_others)).otherwise(from_main)).alias("piece"))
    return links.unionByName(_links_at_work(rows, work))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    Returns ``id_col``, ``n_shingles`` (distinct runs of five words; a shorter text
    is one run), ``component_id`` (smallest id that a chain of similar documents
    reaches) and ``kept`` (whether that is the document itself). Texts without
    words, null ones included, are similar to nothing. Ids must be integers; a
    null id has no group and is kept, and rows that repeat an id get a row each
    with their common group. Other columns are ignored; an empty table gives an
    empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = stored(rows.mapInArrow(
        _sketch, "id long, n_shingles long, digest binary, sketch binary"), "near-sketches")
    usable = sketched.where("n_shingles > 0 and id is not null")
    sets = stored(usable.groupBy("digest").agg(
        F.min("id").alias("id"), F.min_by(F.struct("n_shingles", "sketch"), "id").alias("s")).select("digest", "id", "s.*"), "near-sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"), F.col("n_shingles").alias(f"n_{name}"))
    alike = F.arrow_udf(_estimate, "double")("sketch_a", "sketch_b", "n_a", "n_b") >= LEAST_ESTIMATE
    judge = lambda pairs: pairs.join(side("a"), "a").join(side("b"), "b").withColumn("alike", alike).select("a", "b", F.expr(
        f"least(n_a, n_b) * 100 >= greatest(n_a, n_b) * 50 and (alike or greatest(n_a, n_b) <= {SMALL_SET})").alias("near"))
    judged = stored(judge(_pairs_in_bands(sets)), "near-judged")
    doubtful = stored_side(_doubtful(judged), "near-doubtful")
    pairs, links = _pairs_on_rare_runs(rows.join(doubtful, "id"))
    likely = judged.unionByName(judge(pairs)).where("near").select("a", "b").unionByName(links)
    clusters = stored(connected_components(likely), "near-clusters")

    links = _links_in_clusters(rows, clusters.join(sets.groupBy("id").agg(F.sum("n_shingles").alias("n")), "id"))
    # Different texts under one id belong together, also where another id stands for one of them.
    several = usable.groupBy("id").agg(F.min(F.xxhash64("digest")).alias("low"), F.max(F.xxhash64("digest")).alias("high")).where("low < high")
    one_id = usable.join(several, "id").select(F.col("id").alias("a"), "digest").join(sets.select("digest", F.col("id").alias("b")), "digest")
    components = connected_components(links.unionByName(one_id.select("a", "b")))

    groups = sets.join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    named = sketched.join(groups, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return named.select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.col("component_id").eqNullSafe(F.col(id_col)))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each group of near-duplicates."""
    copies = near_copies(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("_copy")).distinct()
    return docs.join(stored_side(copies, "near-copies"), F.col(id_col) == F.col("_copy"), "left_anti")
