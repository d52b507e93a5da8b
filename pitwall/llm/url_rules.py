"""Allow and block rules for URLs, as DataFrame operations only.

A rule is a host with the start of a path, such as ``example.org/es/``. Each
URL is expanded into every pair of a host suffix and a path prefix as long as those
of some rule. The pairs meet the rules in an equi-join on the first digits of their
hashes alone; full digests then confirm each meeting, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.tables import checked_broadcast

RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
HASH_DIGITS = 8
MAX_BROADCAST_RULES = 100_000


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow",
    hash_digits: int = HASH_DIGITS,
) -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``rule`` (host, then a path that begins with a
    slash) and ``verdict``. A rule fits its host and all subdomains where the
    URL's path starts with the rule's path. Of several fitting rules the
    longest decides, then the one later in text order. Without a fitting rule,
    ``rule`` is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path and fits no rule. Repeated rows each
    get a row; other columns are ignored; an empty table gives an empty result.
    """
    host, slash = F.substring_index("rule", "/", 1), F.instr("rule", "/")
    dots = lambda text: F.length(text) - F.length(F.replace(text, F.lit("."), F.lit("")))
    known = rules.where(F.col("rule").contains("/")).select(
        F.sha2("rule", 256).alias("digest"), "rule", "verdict", dots(host).alias("_dots"), (F.length("rule") - slash + 1).alias("_length"))
    # At most as many shapes as rules; a URL has an expression for each that it is long enough for.
    shapes = [tuple(r) for r in known.select("_dots", "_length").distinct().collect()]
    urls = pages.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
        url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
    ).withColumn("_dots", dots(F.col("host")))
    expressions = F.array_compact(F.array(*[
        F.when((F.col("_dots") >= n) & (F.length("path") >= size), F.concat(F.substring_index("host", ".", -n - 1), F.substring("path", 1, size)))
        for n, size in shapes])) if shapes else F.array().cast("array<string>")
    tries = urls.select("_row", "_id", "host", "path", F.explode_outer(expressions).alias("_expression")).withColumn(
        "_tried", F.sha2("_expression", 256))
    short = lambda digest: F.substring(digest, 1, hash_digits)
    # One row for each short hash, with all rules that share it.
    sharing = known.groupBy(short("digest").alias("_prefix")).agg(F.collect_list(F.struct("digest", "rule", "verdict")).alias("_rules"))
    met = tries.join(checked_broadcast(sharing, MAX_BROADCAST_RULES), short("_tried") == F.col("_prefix"), "left").select(
        "*", F.get(F.filter("_rules", lambda r: r["digest"] == F.col("_tried")), F.lit(0)).alias("_met")).select("*", "_met.rule", "_met.verdict")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("n"), "rule", "verdict")))
    return met.groupBy("_row", "_id", "host", "path").agg(best.alias("_best")).select(
        F.col("_id").alias(id_col), "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )
