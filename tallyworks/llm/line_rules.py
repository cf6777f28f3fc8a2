"""Quality rules for documents, and removal of lines that a host repeats across its documents.

A line that many different documents of one host share is a menu, a notice or other page furniture. Such lines are
taken out, and a document of which too little is left is rejected. Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.tables import read_table, written
from tallyworks.llm.words import squeezed, squeezed_count

PACKED_WORDS = 4096


def with_statistics(documents: DataFrame) -> DataFrame:
    """Replaces ``text`` (not null) by n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    n_repeat_words: words covered by 3-word windows that occur at least twice. To find them, each window's hash is
    joined with its position in one number, whose lowest bits just fit the positions; sorted, equal windows meet.
    In texts of over ``PACKED_WORDS`` words too little of the hash would be left, so there both are sorted as they are.
    Each step is a projection of its own, so that no array is built twice.
    """
    rest = [c for c in documents.columns if c != "text"]
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (documents.select(*rest, squeezed(F.col("text")).alias("words"), lines.alias("lines"),
                                F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"))
               .select(*rest, F.split("words", " ").alias("words"), squeezed_count(F.col("words")).alias("n_words"),
                       F.length(F.replace("words", F.lit(" "))).cast("bigint").alias("word_chars"), "n_symbols",
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines")))
    rest += ["n_words", "word_chars", "n_symbols", "n_dup_lines"]

    last = F.greatest(F.size("words") - 3, F.lit(0)).cast("bigint")
    room = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(last))) - 1
    places = F.sequence(F.lit(0).cast("bigint"), last)
    long = F.size("words") > PACKED_WORDS

    def hashed(i: Column) -> Column:
        return F.xxhash64(*[F.get("words", (i + k).cast("int")) for k in range(3)])

    def near(windows: str, same: Callable[[Column, Column], Column]) -> Column:
        return F.filter(windows, lambda w, k: same(w, F.get(windows, k - 1)) | same(w, F.get(windows, k + 1)))

    packed = F.transform(places, lambda i: hashed(i).bitwiseAND(F.bitwise_not("room")).bitwiseOR(i))
    whole = F.transform(places, lambda i: F.struct(hashed(i).alias("hash"), i.alias("place")))
    again = near("packed", lambda a, b: F.coalesce(a.bitwiseXOR(b).between(0, F.col("room")), F.lit(False)))
    again_whole = near("whole", lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False)))
    found = F.coalesce(F.transform("again", lambda w: w.bitwiseAND(F.col("room"))), F.transform("again_whole", lambda w: w["place"]))
    covered = F.flatten(F.transform("found", lambda i: F.array(i, i + 1, i + 2)))
    return (counted.select(*rest, "words", room.alias("room"))
            .select(*rest, "room", F.when(~long, F.sort_array(packed)).alias("packed"), F.when(long, F.sort_array(whole)).alias("whole"))
            .select(*rest, "room", again.alias("again"), again_whole.alias("again_whole")).select(*rest, found.alias("found"))
            .select(*rest, F.size(F.array_distinct(covered)).cast("bigint").alias("n_repeat_words")))


def normalised_lines(text: Column) -> Column:
    """Every line in lower case with single spaces and every number as 0."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "0"), r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]", " ")
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(line))


def furniture_words(documents: DataFrame, host_column: str, text_column: str, least_documents: int) -> DataFrame:
    """(host, text_key, removed, places): number of words and places of the lines that over ``least_documents`` different
    texts of the host hold.

    The limit is the same for hosts of every size. Exact copies of a text count once.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = written(documents.select(F.xxhash64(host_column).alias("host"), F.xxhash64(text).alias("text_key"),
                                     normalised_lines(text).alias("lines"))
                    .select("host", "text_key", F.posexplode("lines").alias("place", "line")).where("line <> ''")
                    .select("host", "text_key", "place", F.xxhash64("line").alias("line"),
                            (F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1).alias("words"))
                    .distinct(), "document-lines")
    shared = (lines.select("host", "line", "text_key").distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
              .where(F.col("n") > least_documents))
    shared = written(shared.select("host", "line"), "shared-lines")
    return lines.join(shared, ["host", "line"]).groupBy("host", "text_key").agg(
        F.sum("words").alias("removed"), F.collect_list("place").alias("places"))


def without_shared_lines(documents: DataFrame, host_column: str = "source", text_column: str = "text", least_documents: int = 6) -> DataFrame:
    """The documents with the lines taken out that over ``least_documents`` different texts of their host hold."""
    shared = written(furniture_words(documents, host_column, text_column, least_documents), "removed-lines")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64(host_column).alias("host"), F.xxhash64(text).alias("text_key"))
    old = F.col("document")[text_column]
    left = F.array_join(F.filter(F.split(old, "\n"), lambda _, place: ~F.array_contains("places", place)), "\n")
    return rows.join(shared, ["host", "text_key"], "left").select(
        *[F.when(F.col("places").isNull(), old).otherwise(left).alias(c) if c == text_column else F.col("document")[c].alias(c)
          for c in documents.columns])


def apply_quality_rules(documents: DataFrame, id_column: str = "doc_id", host_column: str = "source", text_column: str = "text",
                        least_words: int = 50, most_repeated: int = 50, least_documents: int = 6,
                        least_left: float = 0.3) -> DataFrame:
    """Statistics and verdict of every document.

    base_failed: fewer than ``least_words`` words, or over ``most_repeated`` percent of the words in repeated 3-word
    windows. kept: the base rules hold, and without the host's shared lines at least ``least_words`` words and
    ``least_left`` of all words are left. Null texts have no words and fail. Rows without host form one host. Repeated rows
    are judged alike. An empty table gives no rows.
    """
    removed = written(furniture_words(documents, host_column, text_column, least_documents).drop("places"), "removed-words")
    text = F.coalesce(F.col(text_column), F.lit(""))
    stats = with_statistics(
        documents.select(F.col(id_column).alias("doc_id"), F.xxhash64(host_column).alias("host"), text.alias("text"))
        .select("doc_id", "host", F.xxhash64("text").alias("text_key"), "text"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return (stats.join(removed, ["host", "text_key"], "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                    (~failed & (left >= least_words) & (left >= least_left * F.col("n_words"))).alias("kept"),
                    F.coalesce("removed", F.lit(0)).cast("bigint").alias("n_shared_line_words")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document; a document's source is its host."""
    return apply_quality_rules(read_table(spark, folder, "documents"))
