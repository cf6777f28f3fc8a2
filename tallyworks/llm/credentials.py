"""Secrets in documents, told apart from examples that everybody copies.

Patterns find candidates: assigned passwords and tokens, access keys, long hexadecimal strings and other opaque
tokens. How many owners and repositories hold a candidate's value then shows what it is: a value seen with many
owners, or in many repositories of one owner, is a copied example; one that stays in few places looks live. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import read_table, written

# Kind, pattern, the group that holds the secret, its least length.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_KINDS = [("assign", ASSIGN, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]{24,}", 0, 24)]
# A token of 20 or more characters with a digit, a capital and a small letter.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{20})(?=[A-Za-z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])"
                    r"[A-Za-z0-9_-]+", 0, 20)
SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:bigint>>"
MASK = "[SECRET]"


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of the pattern's leftmost matches whose secret is long enough, in code points.

    The text between the matches and the matches themselves add up to the positions.
    """
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"))

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.xxhash64(match["secret"]).alias("value"))
        fits = F.length(match["secret"]) >= least
        return F.struct(end.alias("at"), F.when(fits, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPAN)
    found = F.aggregate(matches, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans")), add,
                        lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def candidates(documents: DataFrame, text_column: str) -> DataFrame:
    """All columns but the text, with ``text_key`` (a hash of the text) and ``found`` (sorted candidate spans)."""
    found = [_spans(F.col("_text"), rank, *kind) for rank, kind in enumerate([*BASE_KINDS, OPAQUE])]
    rest = [F.col(f"`{c}`") for c in documents.columns if c != text_column]
    return (documents.select(F.struct(F.lit(0), *rest).alias("row"), F.coalesce(text_column, F.lit("")).alias("_text"))
            .select("row", F.xxhash64("_text").alias("text_key"), F.sort_array(F.concat(*found)).alias("found")))


def ownership(found: DataFrame, repository: str, owner: str) -> DataFrame:
    """(value, owners, repositories) of every candidate value: how many distinct ones hold it.

    Each step sums before it shuffles, so a value that a large part of the corpus holds costs a row per task.
    """
    held = found.select(F.explode("found.value").alias("value"), F.col(f"row.{repository}").alias("repository"),
                        F.col(f"row.{owner}").alias("owner")).distinct()
    return (held.groupBy("value", "owner").count()
            .groupBy("value").agg(F.count("*").alias("owners"), F.sum("count").alias("repositories")))


def find_secrets(documents: DataFrame, text_column: str = "text", repository: str = "doc_id", owner: str = "source",
                 most_owners: int = 2, most_repositories: int = 10) -> tuple[DataFrame, DataFrame]:
    """Two tables: (row, text_key, found) per document, and (text_key, live, copied) per text with candidates.

    row: the document's other columns. found: its candidate spans, sorted by start, in code points. live: spans
    whose value at most ``most_owners`` owners and ``most_repositories`` repositories hold. copied: the other spans,
    published examples. Opaque tokens
    that overlap another span, or that are copied, are in neither. Null texts count as empty; rows without owner
    or repository share one unnamed one. Repeated rows get the same spans.
    """
    found = written(candidates(documents, text_column), "secret-candidates")
    held = written(ownership(found, repository, owner), "secret-ownership")
    spans = (found.where(F.size("found") > 0).groupBy("text_key").agg(F.first("found").alias("found"))
             .select("text_key", "found", F.explode("found").alias("span")))
    opaque = F.col("span.rank") == len(BASE_KINDS)
    covered = F.exists("found", lambda s: (s["rank"] < len(BASE_KINDS)) & (s["start"] < F.col("span.end"))
                       & (F.col("span.start") < s["end"]))
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    judged = (spans.where(~(opaque & covered)).select("text_key", "span", F.col("span.value").alias("value"))
              .join(held, "value").where(live | (F.col("span.rank") < len(BASE_KINDS)))
              .groupBy("text_key").agg(F.sort_array(F.collect_list(F.when(live, F.col("span")))).alias("live"),
                                       F.sort_array(F.collect_list(F.when(~live, F.col("span")))).alias("copied")))
    return found, written(judged, "judged-secrets")  # as a table, so that a text with very many copies is split where they meet


def _named(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked_text(text: Column, spans: Column) -> Column:
    """The text with each stretch of sorted, perhaps overlapping spans replaced by a mark."""
    stretch = "array<struct<start:bigint,end:bigint>>"

    def merge(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] > span["start"]),
                       F.array_append(F.slice(done, 1, F.size(done) - 1), joined))
                .otherwise(F.array_append(done, F.struct(span["start"].alias("start"), span["end"].alias("end")))))

    merged = F.aggregate(spans, F.array().cast(stretch), merge)
    # What is kept lies between the end of one stretch and the start of the next.
    ends = F.concat(F.array(F.lit(0).cast("bigint")), F.transform(merged, lambda s: s["end"]))
    starts = F.concat(F.transform(merged, lambda s: s["start"]), F.array(F.length(text).cast("bigint")))
    kept = F.zip_with(ends, starts, lambda a, b: text.substr((a + 1).cast("int"), (b - a).cast("int")))
    return F.array_join(kept, MASK)


def mask_secrets(documents: DataFrame, text_column: str = "text", repository: str = "doc_id",
                 owner: str = "source") -> DataFrame:
    """The documents with live-looking secrets masked; published examples and all other text stay."""
    _, judged = find_secrets(documents, text_column, repository, owner)
    hits = judged.where(F.size("live") > 0).select("text_key", "live")
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("text_key"))
    text = F.col("document")[text_column]
    masked = F.when(F.col("live").isNull(), text).otherwise(masked_text(text, F.col("live")))
    return (rows.join(hits, "text_key", "left")
            .select(*[masked.alias(c) if c == text_column else F.col("document")[c].alias(c) for c in documents.columns]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the pattern matches, all spans, and how many look live.

    A document stands for a repository and its source for the owner.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    found, judged = find_secrets(documents)
    base = F.filter("found", lambda s: s["rank"] < len(BASE_KINDS))
    ranks = F.transform("base", lambda s: s["rank"])
    count = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("bigint").alias(f"n_{kind}")
             for rank, (kind, *_) in enumerate(BASE_KINDS)]
    every = F.sort_array(F.concat("live", "copied"))
    return (found.withColumn("base", base).join(judged, "text_key", "left")
            .select("row.doc_id", *count, F.sha2(_named(F.col("base")), 256).alias("base_sha256"),
                    F.coalesce(_named(every), F.lit("")).alias("spans"),
                    F.coalesce(F.size("live"), F.lit(0)).cast("bigint").alias("n_live"),
                    F.coalesce(F.size("copied"), F.lit(0)).cast("bigint").alias("n_copied")))
