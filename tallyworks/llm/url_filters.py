"""Exact membership of URLs in allow and block lists through a cascade of Bloom filters.

A Bloom filter of the listed keys accepts all of them and, by mistake, a few others. As the corpus's keys are all
known, those few can be found and put into a second filter; the listed keys that this one accepts by mistake go into a
third, and so on until no mistake is left. The first filter that rejects a key then tells on which side it is, for
every key of the corpus, without a join. Everything runs as column expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import read_table, written

BITS_PER_KEY = 12
HASHES = 6
MOST_LISTED = 500_000  # longer lists are joined; up to here the first filter has 750 kB, the others far less

# Words in the names of hosts that are blocked where no rule applies.
SPAM_TERMS = ["bets", "casino", "pills", "poker", "viagra"]

# Verdict, host and path of each rule.
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(bits)) for k in range(HASHES)]


def _bloom_filter(keys: DataFrame, level: int, count: int) -> bytes:
    """The filter's bits, lowest first in each byte; each task combines its bits before they are shuffled."""
    size = -(-count * BITS_PER_KEY // 8)
    bit = F.explode(F.array(*_positions(F.col("key"), level, size * 8))).alias("bit")
    rows = (keys.select(bit).selectExpr("bit div 8 AS byte", "shiftleft(1, CAST(bit % 8 AS INT)) AS bits")
            .groupBy("byte").agg(F.bit_or("bits").alias("bits")).toPandas())
    filled = np.zeros(size, np.uint8)
    filled[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return filled.tobytes()


def _accepts(key: Column, level: int, bits: bytes) -> Column:
    held = F.lit(bits)

    def is_set(position: Column) -> Column:
        byte = F.ascii(F.decode(held.substr((position / 8).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
        return F.getbit(byte, (position % 8).cast("int")) == 1

    return reduce(and_, map(is_set, _positions(key, level, len(bits) * 8)))


class FilterCascade:
    """Exact membership in ``listed`` for every key of ``universe``; both have one column of keys.

    Null keys are in no list. Keys outside the universe may be misjudged. The filters grow with the list; see ``with_listed``.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame):
        listed = written(listed.toDF("key").dropna().distinct(), "listed-keys")
        others = universe.toDF("key").dropna().distinct().join(listed, "key", "left_anti")
        inside, outside = listed, written(others, "other-keys")
        self.filters: list[bytes] = []
        while count := inside.count():
            level = len(self.filters)
            self.filters.append(_bloom_filter(inside, level, count))
            mistaken = written(outside.where(_accepts(F.col("key"), level, self.filters[-1])), "mistaken-keys")
            inside, outside = mistaken, inside

    def contains(self, key: Column) -> Column:
        # Behind the last filter a key belongs to what that one holds: listed keys if their number is odd.
        inside = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            inside = F.when(_accepts(key, level, self.filters[level]), inside).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(inside, F.lit(False))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, verdict: str, labels: int, lengths: list[int]) -> Column:
    """Every key under which a rule for the URL may be listed: parent hosts times the listed lengths of paths."""
    parts = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                          lambda n: F.array_join(F.slice(parts, -n, n), "."))
    starts = F.array(*[F.when(F.length(path) >= n, path.substr(1, n)) for n in lengths])
    pairs = F.flatten(F.transform(parents, lambda h: F.transform(F.array_compact(starts), lambda p: F.concat(F.lit(f"{verdict} "), h, p))))
    return F.array_distinct(pairs)


def with_listed(rows: DataFrame, columns: list[str], keys: Column, listed: DataFrame, most_listed: int = MOST_LISTED) -> DataFrame:
    """Adds ``listed``: those of the row's keys that are in the one column of ``listed``, in any order.

    ``keys`` is an array worked out from ``columns`` alone. Lists of up to ``most_listed`` keys become filters.
    """
    listed = written(listed.toDF("key").dropna().distinct(), "listed")
    asked = rows.select(*columns).distinct().select(*columns, F.explode(keys).alias("key"))
    if listed.count() <= most_listed:
        return rows.withColumn("listed", F.filter(keys, FilterCascade(listed, asked.select("key")).contains))
    found = asked.join(listed, "key", "left_semi").groupBy(*columns).agg(F.collect_set("key").alias("listed"))
    return rows.join(found, columns, "left").withColumn("listed", F.coalesce("listed", F.array().cast("array<string>")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], blocked_hosts: DataFrame, url_column: str = "url",
               most_listed: int = MOST_LISTED) -> DataFrame:
    """Adds host, path, rule and verdict to every row of ``pages``, in place of columns that have these names.

    A rule (verdict, host, path) covers its host and all subdomains where the URL's path starts with the rule's;
    the longest wins, ``allow`` before ``block`` among equal ones. URLs that no rule covers are blocked if their
    host is in ``blocked_hosts`` (one column, of any length), else allowed. Null and malformed URLs have an empty host and path.
    Repeated rows stay repeated; an empty table gives an empty one.
    """
    host, path = split_url(F.col(url_column))
    labels = max((len(h.split(".")) for _, h, _ in rules), default=0)
    lengths = sorted({len(p) for _, _, p in rules})
    of_rules = [rule_keys(F.col("host"), F.col("path"), v, labels, lengths) for v in sorted({v for v, _, _ in rules})]
    keys = F.concat(*of_rules, F.array(F.concat(F.lit("host "), "host")))
    listed = pages.sparkSession.createDataFrame([(f"{v} {h}{p}",) for v, h, p in rules], "key string")
    listed = listed.union(blocked_hosts.select(F.concat(F.lit("host "), F.col(blocked_hosts.columns[0]))))
    split = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))

    fitting = F.transform(F.filter("listed", lambda k: ~k.startswith("host ")), lambda k: F.struct(
        (F.length(k) - F.instr(k, " ")).alias("size"), k.startswith("allow ").alias("allowed"),
        F.substring_index(k, " ", 1).alias("verdict"), k.substr(F.instr(k, " ") + 1, F.length(k)).alias("rule")))
    judged = with_listed(split, ["host", "path"], keys, listed, most_listed).withColumn("best", F.array_max(fitting))
    on_list = F.exists("listed", lambda k: k.startswith("host "))
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(*kept, "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.when(on_list, "block").otherwise("allow")).alias("verdict"))


def spam_hosts(pages: DataFrame, terms: list[str], url_column: str = "url") -> DataFrame:
    """The distinct hosts whose name holds one of the terms as a word."""
    host, _ = split_url(F.col(url_column))
    return pages.select(host.alias("host")).distinct().where(F.col("host").rlike(rf"(^|[.-])({'|'.join(terms)})([.-]|$)"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, RULES, spam_hosts(pages, SPAM_TERMS)).select("page_id", "host", "path", "rule", "verdict")
