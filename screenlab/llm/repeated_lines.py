"""Removal of runs of lines that the corpus already has.

The lines of a document form a sequence of line ids.  All suffixes of these sequences are
ranked by their first line, then by one line more at a time: the rank of a suffix by its
first h + 1 lines follows from its rank by the first h and that of the next suffix.  Ranking
stops at the number of lines from which every run counts; shorter runs count when they have
enough words.  Of the suffixes that are equal to a depth the earliest is the original and the
others are copies.  A longer repeated run is a chain of such copies, one for each of its
lines, so together they cover the whole maximal run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlab.operators.features import ordered_positions
from screenlab.session import materialize

#: A repeated run counts when it has as many lines or as many words.
MIN_LINES, MIN_WORDS = 3, 50


def _line_ids(docs: DataFrame, text: str) -> DataFrame:
    """(doc, at, rank, own): the lines with a word, numbered in their document, their ids and numbers of words."""
    count = lambda x: F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+"))
    ids = F.transform(F.split(text, "\n"), lambda x: F.struct(F.xxhash64(x).alias("rank"), count(x).alias("own")))
    lines = docs.select(_key(text), F.posexplode(F.filter(ids, lambda x: x["own"] > 0)).alias("at", "x"))
    return lines.select("doc", "at", "x.rank", "x.own")


def _key(text: str):
    """Rows with the same id and text are one document."""
    return F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("text")).alias("doc")


def _only_shared(suffixes: DataFrame, *rank: str) -> DataFrame:
    """Suffixes whose rank another one has; no run can begin at the rest."""
    shared = suffixes.groupBy(*rank).agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    return suffixes.join(shared, list(rank))


def _copies(suffixes: DataFrame, rank: list[str], depth: int) -> DataFrame:
    """(doc, at) of the first `depth` lines of all suffixes but the earliest of each rank."""
    place = F.struct("doc.id", "doc.text", "at")
    first = suffixes.groupBy(*rank).agg(F.min(place).alias("first"))
    later = suffixes.join(first, rank).filter(place != F.col("first"))
    return later.select("doc", F.explode(F.sequence("at", F.col("at") + (depth - 1))).alias("at"))


def copied_lines(docs: DataFrame, min_lines: int = MIN_LINES, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, at) of every line in a run of `min_lines` lines or `min_words` words that repeats an earlier place.

    A line that several such runs cover can come more than once.
    """
    counts = lambda rows, depth: rows if depth >= min_lines else rows.filter(F.col("words") >= min_words)
    lines = _line_ids(docs.filter("doc_id is not null"), text)
    suffixes = _only_shared(lines, "rank").select("doc", "at", "rank", "own", F.col("own").alias("words"))
    suffixes = materialize(suffixes.dropDuplicates(["doc", "at"]))
    found = _copies(counts(suffixes, 1), ["rank"], 1)
    following = Window.partitionBy("doc").orderBy("at").rangeBetween(1, 1)
    for depth in range(2, min_lines + 1):
        words = F.col("own") + F.first("words").over(following)
        pairs = suffixes.select("doc", "at", "own", F.col("rank").alias("a"), F.first("rank").over(following).alias("b"), words.alias("words"))
        pairs = materialize(_only_shared(pairs.filter("b is not null"), "a", "b"))
        found = found.union(_copies(counts(pairs, depth), ["a", "b"], depth))
        if depth < min_lines:
            ranks = ordered_positions(pairs.select("a", "b").distinct(), [], ["a", "b"], name="rank")
            suffixes = pairs.join(ranks, ["a", "b"]).select("doc", "at", "rank", "own", "words")
    return found


def remove_copied_runs(docs: DataFrame, min_lines: int = MIN_LINES, text: str = "text", name: str = "n_removed_lines") -> DataFrame:
    """Delete all but the earliest copy of runs of `min_lines` lines or `MIN_WORDS` words, or more.

    Copies are ordered by doc_id, then by place.  Blank lines neither count nor interrupt a
    run, and stay.  All rows and columns stay, with the shorter text and the number of
    lines removed as the column `name`, replacing one of that name.  Null texts stay null.
    Rows that repeat a doc_id and its text lose the same lines; rows without a doc_id lose none.
    """
    gone = copied_lines(docs, min_lines, text).groupBy("doc").agg(F.collect_set("at").alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), _key(text), F.col(text).alias("text")).join(gone, "doc", "left")
    rows = rows.withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("text", "\n")))
    rows = rows.withColumn("places", F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i).rlike(r"[^\x20\x09-\x0D]")))
    rows = rows.withColumn("removed", F.transform("gone", lambda at: F.get("places", at)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    shorter = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    columns = [shorter.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != name]
    return rows.select(*columns, F.coalesce(F.size(F.col("gone")), F.lit(0)).cast("long").alias(name))


def line_report(docs: DataFrame) -> DataFrame:
    """Per document the lines removed and the text that stays."""
    return remove_copied_runs(docs.select("doc_id", "text")).select("doc_id", "n_removed_lines", "text")
