"""Mix the sources of a corpus to target weights, as DataFrame operations only.

Each source's documents are put into a random but repeatable order, which
makes the source one long stream of words. The mix takes words from the start
of the stream, and from its start again once the stream has ended, up to the
source's target. What it takes is cut into blocks of equal length.

The blocks of all sources are then dealt to output shards. A tree splits the
shards into halves again and again; at each split, how many of a source's
blocks go left is drawn from the multivariate hypergeometric distribution, so
every shard gets the blocks that dealing from one well-shuffled pile would give
it, and each source's quota comes out exactly. Within a source, blocks are
numbered in a permuted order and each shard draws its own range of numbers.
Rows of a shard are finally ordered by a random key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import stored, stored_side
from pitwall.llm.words import WORD_PATTERN

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 4096
SHARDS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """Add ``target`` to a table of (``source``, ``source_size``).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's
    size and leaves the excess to the others by weight, until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # The sources that reach their limit first are those with the least room for their weight.
    by_room = Window.orderBy("_room", F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ranked = sizes.withColumns({
        "_weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")),
        "_limit": F.col("source_size") * float(most),
    }).withColumn("_room", F.col("_limit") / F.col("_weight"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    levelled = ranked.withColumns({"_level": left / F.sum("_weight").over(onward), "_place": F.row_number().over(by_room)})
    # The first source with room to spare fixes the words per unit of weight for all that follow.
    final = F.min_by("_level", F.when(F.col("_room") > F.col("_level"), F.col("_place"))).over(every)
    return levelled.withColumn("target", F.least("_limit", F.coalesce(final * F.col("_weight"), F.col("_limit")))).select(
        "source", "source_size", "target"
    )


def uniform(*parts) -> Column:
    """A repeatable number from 0 up to, but not including, 1."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / float(1 << 53)


def hypergeometric(good: Column, total: Column, draws: Column, chance: Column) -> Column:
    """How many of ``good`` among ``total`` items come up in ``draws`` draws
    without return, at the point ``chance`` of the distribution.

    Weights are built outward from the most likely count, up to a distance
    beyond which they vanish in double precision.
    """
    least, most = F.greatest(F.lit(0), draws + good - total), F.least(good, draws)
    peak = F.least(most, F.greatest(least, F.floor((draws + 1) * (good + 1) / (total + 2)).cast("long")))
    part = good / F.greatest(total, F.lit(1))
    reach = F.ceil(12 * F.sqrt(draws * part * (1 - part)) + 40).cast("long")
    low, high = F.greatest(least, peak - reach), F.least(most, peak + reach)
    up = lambda x: (good - x) * (draws - x) / ((x + 1.0) * (total - good - draws + x + 1.0))
    none = F.array(F.struct(peak.alias("x"), F.lit(1.0).alias("w")))

    def walk(steps: Column, weigh) -> Column:
        return F.aggregate(steps, none, lambda made, x: F.concat(made, F.array(F.struct(
            x.alias("x"), (F.element_at(made, -1)["w"] * weigh(x)).alias("w")))))

    empty = F.array().cast("array<bigint>")
    above = F.when(high > peak, F.sequence(peak + 1, high)).otherwise(empty)
    below = F.when(low < peak, F.sequence(peak - 1, low)).otherwise(empty)
    counts = F.concat(walk(above, lambda x: up(x - 1)), F.slice(walk(below, lambda x: 1.0 / up(x)), 2, 1 << 30))
    whole = F.aggregate(counts, F.lit(0.0), lambda s, c: s + c["w"])
    start = F.struct((chance * whole).alias("left"), peak.alias("x"), F.lit(False).alias("found"))
    return F.aggregate(counts, start, lambda s, c: F.when(s["found"], s).otherwise(F.struct(
        (s["left"] - c["w"]).alias("left"), c["x"].alias("x"), (s["left"] < c["w"]).alias("found"))))["x"]


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split each source's ``blocks`` among ``shards`` (a power of two).

    Returns ``source`` and ``ends``: how many of its blocks the first 1, 2, ...
    shards hold together. Shards differ by at most one block per level in size.
    """
    nodes = quotas.orderBy(F.col("source").asc_nulls_last()).agg(
        F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("none"), "source", "blocks"))).alias("_all")
    ).select(F.col("_all.source").alias("sources"), F.col("_all.blocks").alias("held"), F.lit(0).alias("shard"))
    total = lambda held: F.aggregate(held, F.lit(0).cast("long"), lambda s, x: s + x)
    for level in range(int(math.log2(shards))):
        start = F.struct(
            F.array().cast("array<bigint>").alias("taken"), total(F.col("held")).alias("rest"),
            F.floor(total(F.col("held")) / 2).cast("long").alias("draws"),
        )

        def draw(s: Column, have: Column) -> Column:
            chance = uniform(F.lit(seed), F.lit(level), F.col("shard"), F.size(s["taken"]))
            got = F.element_at(F.transform(F.array(chance), lambda u: hypergeometric(have, s["rest"], s["draws"], u)), 1)
            return F.element_at(F.transform(F.array(got), lambda g: F.struct(
                F.concat(s["taken"], F.array(g)).alias("taken"), (s["rest"] - have).alias("rest"),
                (s["draws"] - g).alias("draws"))), 1)

        split = nodes.withColumn("_left", F.aggregate("held", start, draw)["taken"])
        halves = F.array(
            F.struct(F.col("_left").alias("held"), (F.col("shard") * 2).alias("shard")),
            F.struct(F.zip_with("held", "_left", lambda a, b: a - b).alias("held"), (F.col("shard") * 2 + 1).alias("shard")),
        )
        nodes = split.select("sources", F.inline(halves))
    held = nodes.select("shard", F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("held").alias("blocks"))))
    sums = lambda rows: F.transform(
        F.sequence(F.lit(1), F.lit(shards)),
        lambda k: F.aggregate(F.slice(rows, 1, k), F.lit(0).cast("long"), lambda s, r: s + r["blocks"]),
    )
    return held.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("shard", "blocks"))).alias("_rows")
    ).select("source", sums(F.col("_rows")).alias("ends"))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE, most: float = MOST_REPEATS,
    block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 7,
) -> DataFrame:
    """The pieces of documents that make up the mix, and the documents it leaves out.

    Returns ``row`` (a number of the document's row), ``id_col``, ``size`` (words of the whole document), ``source_size``,
    ``target``, ``shard``, ``place`` (sort by it within a shard), ``round`` (0 for
    the first use of the document, 1 for its repeat), ``from_word`` and ``words``.
    A document that the mix leaves out, such as one without words or with a null
    text, has one row with 0 words and no shard. A null source is a source of
    its own. Ids may repeat or be null; equal rows are used alike. Other columns
    are ignored. An empty table gives an empty result.
    """
    sized = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("_id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size")), "mix-sizes")
    # About as many cells as documents in a cell, so that neither running sum below sees many rows at once.
    cells = max(1, math.isqrt(sized.count()))
    placed = sized.withColumn("_at", uniform(F.lit(seed), F.col("_id"))).withColumn(
        "_cell", F.floor(F.col("_at") * cells).cast("int"))
    by_cell = placed.groupBy("source", "_cell").agg(F.sum("size").alias("_words"))
    targets = source_targets(by_cell.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, most)
    plan = stored(targets.withColumns({
        "_quota": F.floor("target").cast("long"),
        "blocks": F.ceil(F.floor("target") / block_words).cast("long"),
    }), "mix-targets")
    dealt = deal_blocks(plan.select("source", "blocks"), shards, seed)
    plan = plan.join(dealt, plan["source"].eqNullSafe(dealt["source"])).drop(dealt["source"])
    ahead = Window.partitionBy("source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_start = by_cell.withColumn("_start", F.coalesce(F.sum("_words").over(ahead), F.lit(0))).drop("_words")
    cell_plan = cell_start.join(plan, cell_start["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    inner = Window.partitionBy("source", "_cell").orderBy("_at", "_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    streams = placed.withColumn("_before", F.coalesce(F.sum("size").over(inner), F.lit(0))).alias("d").join(
        cell_plan.alias("c"),
        F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d._cell") == F.col("c._cell")),
    ).select("row", "_id", "size", "source_size", "target", "_quota", "blocks", "ends", F.col("d.source").alias("source"),
             (F.col("_start") + F.col("_before")).alias("_first"))
    rounds = F.transform(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1)), lambda r: F.struct(
        r.alias("round"),
        (F.col("_first") + r * F.col("source_size")).alias("low"),
        F.least(F.col("_first") + r * F.col("source_size") + F.col("size"), F.col("_quota")).alias("high")))
    pieces = F.flatten(F.transform(F.filter(rounds, lambda r: r["low"] < r["high"]), lambda r: F.transform(
        F.sequence(F.floor(r["low"] / block_words), F.floor((r["high"] - 1) / block_words)),
        lambda b: F.struct(
            r["round"].alias("round"), b.alias("block"),
            (F.greatest(r["low"], b * block_words) - r["low"]).alias("from_word"),
            (F.least(r["high"], (b + 1) * block_words) - F.greatest(r["low"], b * block_words)).alias("words")))))
    drawn = streams.withColumn("_piece", F.explode_outer(pieces)).select("*", "_piece.*")
    # Blocks keep out of stream order: a step that shares no factor with their number visits each once.
    step = F.lit(1_000_003)
    number = F.when(F.pmod(F.col("blocks"), step) == 0, F.col("block")).otherwise(F.pmod(F.col("block") * step, F.col("blocks")))
    shard = F.size(F.filter("ends", lambda end: end <= F.col("_number")))
    return drawn.withColumn("_number", number).select(
        "row", F.col("_id").alias(id_col), "size", "source_size", "target",
        F.when(F.col("block").isNotNull(), shard).alias("shard"),
        F.xxhash64(F.lit(seed), F.col("_id"), F.col("round"), F.col("block")).alias("place"),
        "round", F.coalesce("from_word", F.lit(0)).alias("from_word"), F.coalesce("words", F.lit(0)).alias("words"),
    )


def document_use(pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document of ``mix_sources``: how many of its words the mix takes,
    repeats counted, and the ``shards`` that hold them. Rows that repeat an id stay apart."""
    return pieces.groupBy("row", id_col, "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards")).drop("row")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Whole documents in the proportions of the mix, ordered by shard and, within a shard, by
    place. A document comes once for each round in which the mix takes at least half of it,
    at the place of its first piece."""
    pieces = mix_sources(docs, id_col, **options)
    first = F.min(F.struct("from_word", "shard", "place"))
    used = pieces.where("words > 0").groupBy(F.col(id_col).alias("_used"), "round", "size").agg(F.sum("words").alias("n"), first.alias("first"))
    used = used.where(F.col("n") * 2 >= F.col("size")).select("_used", F.col("first.shard").alias("_shard"), F.col("first.place").alias("_place"))
    used = stored_side(used, "mix-documents")
    return docs.join(used, F.col(id_col).eqNullSafe(F.col("_used"))).orderBy("_shard", "_place").drop("_used", "_shard", "_place")
