"""Removal of passages that repeat across documents, by three-line windows.

Every run of three consecutive lines with a word is hashed; a text with only one
or two such lines is a window as a whole.  Of each window
that occurs more than once anywhere, the first occurrence (smallest doc_id,
then position) stays and the later ones go: the lines that they cover are
merged, so that overlapping windows remove a longer passage as a whole.
Single common lines within a longer text, such as a heading, are left alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import WORD, joined_by_unique, read_table, stored

WINDOW = 3
# What is compared of a line: its text without surrounding white space.
_EDGES = r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _line_hashes(text: Column) -> Column:
    """A hash of each line with a word."""
    words = F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, _EDGES, ""))
    return F.transform(F.filter(words, lambda line: line != ""), lambda line: F.xxhash64(line))


def _without_lines(text: Column, covered: Column) -> Column:
    """``text`` without those lines whose places among the lines with a word are ``covered``."""

    def kept(lines: Column) -> Column:
        worded = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda k: F.get(lines, k).rlike(WORD))
        gone = _let(worded, lambda places: F.transform(covered, lambda place: F.get(places, place)))
        rest = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(rest, lambda k: F.get(lines, k)), "\n")

    return _let(F.split(text, "\n"), kept)


def line_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, version, lines, position, window, check) for each three consecutive
    lines with a word, and for the whole of a text with fewer.

    ``version`` is a hash of the text, which tells apart texts under one doc_id, and
    ``lines`` the text's number of lines with a word.  ``position`` is the place, from 0,
    of the window's first line among them; ``window`` and ``check`` together identify
    the window's text.
    """
    hashes = docs.select("doc_id", F.xxhash64("text").alias("version"), _line_hashes(F.col("text")).alias("hashes"))

    def window(first: Column, at: Column) -> Column:
        # Hashes skip the nulls past the end of a short text.
        lines = [first, *(F.get("hashes", at + k) for k in range(1, WINDOW))]
        return F.struct(F.xxhash64(*lines).alias("window"), F.hash(*lines).alias("check"))

    starts = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(1)))
    placed = F.posexplode(F.transform(starts, window)).alias("position", "hashed")
    return hashes.where(F.size("hashes") > 0).select("doc_id", "version", F.size("hashes").alias("lines"), placed).select(
        "doc_id", "version", "lines", "position", "hashed.window", "hashed.check"
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, covered, emptied) for texts with a later occurrence of a
    window; ``covered`` holds the places, among the lines with a word, to remove, and
    ``emptied`` says whether these are all of them."""
    windows = stored(line_windows(docs), "line-windows")
    place = F.struct("doc_id", "version", "position")
    first = windows.groupBy("window", "check").agg(F.min(place).alias("first"), F.count("*").alias("found")).where("found > 1")
    later = joined_by_unique(windows, stored(first, "repeated-windows"), ["window", "check"], "found").where(place > F.col("first"))
    removed = later.groupBy("doc_id", "version").agg(
        F.first("lines").alias("lines"),
        F.array_distinct(
            F.flatten(F.transform(F.collect_list("position"), lambda p: F.sequence(p, p + (WINDOW - 1))))
        ).alias("places"),
    )
    covered = removed.select("doc_id", "version", "lines", F.filter("places", lambda p: p < F.col("lines")).alias("covered"))
    return covered.select("doc_id", "version", "covered", (F.size("covered") == F.col("lines")).alias("emptied"))


def without_repeated_lines(docs: DataFrame, keep_emptied: bool = True) -> DataFrame:
    """``docs`` with ``text`` freed of later occurrences, and ``removed_lines``.

    A null text stays null; a text with one or two
    lines with a word goes only if an earlier text has just the same; a document
    whose every line occurs earlier ends with an empty text or, without
    ``keep_emptied``, is left out.  Lines without a word stay unless nothing else does.
    Different texts under one doc_id are compared like any others; rows equal in
    both count as one document and keep the same lines.  Other columns are kept as they are, but
    one named removed_lines is replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_version"))
    removed = repeated_lines(docs)
    joined = rows.join(removed, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_version") == F.col("version")), "left")
    if not keep_emptied:
        joined = joined.where("emptied is null or not emptied")
    text = (
        F.when(F.col("covered").isNull(), F.col("row.text"))
        .when(F.col("emptied"), "")
        .otherwise(_without_lines(F.col("row.text"), F.col("covered")))
    )
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce(F.size("covered"), F.lit(0)).cast("bigint").alias("removed_lines"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated passages: doc_id, text, removed_lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)
