"""Quality rules whose cut-offs come with a bound on wrongly rejected documents.

Fixed base rules reject very short and very repetitive texts.  Beyond them,
each measure of a text (symbols per word, say) gets a cut-off per language,
chosen on labelled documents.  All combinations of cut-offs are tried.  Only those
qualify for which the share of good
documents that they reject together is proven to be below ``false_rejection``; of those,
the one that rejects most bad documents, less the good ones, is taken.  The proof
is the exact binomial test, and the allowed error ``confidence_error`` is
divided by the number of all tests made (Bonferroni), so that the chosen
cut-offs of all languages hold together.  Languages with too few labelled documents to prove
cut-offs by themselves share one set of them, proven on all of them together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import WORD, read_table, stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Measures of a text, higher being worse, and the cut-offs tried for each, ascending.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "chars_per_word": "word_chars / n_words",
}
CUTOFFS = {
    "symbols_per_word": [0.05, 0.1, 0.2, 0.4, 0.8, 1.6],
    "exclamations_per_word": [0.05, 0.1, 0.2, 0.4, 0.8, 1.6],
    "repeated_words": [0.05, 0.1, 0.2, 0.3, 0.4],
    "chars_per_word": [8.0, 10.0, 12.0, 16.0, 24.0],
}


def _in_repeated_windows(hashes: str) -> tuple[Column, Column]:
    """How to count the words inside windows that occur twice or more.

    The first column, to be computed before the second, sorts the windows'
    hashes with their positions, so that equal ones are neighbours.  Texts
    without a repeat are spared it.
    """
    repeats = F.size(hashes) > F.size(F.array_distinct(hashes))
    ordered = F.when(repeats, F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at")))))

    def same(window: Column, other: Column) -> Column:
        return F.coalesce(F.get("ordered", other)["hash"] == window["hash"], F.lit(False))

    found = F.filter("ordered", lambda w, k: same(w, k - 1) | same(w, k + 1))
    covered = F.flatten(F.transform(found, lambda w: F.sequence(w["at"], w["at"] + (REPEAT_WINDOW - 1))))
    return ordered, F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the counts that the rules use, for every document.

    A null text counts as one without words.
    """
    whole = F.coalesce("text", F.lit(""))
    text = F.btrim(whole, F.lit(" \t\n\x0b\x0c\r"))
    words = docs.select("doc_id", "lang", text.alias("text"), whole.alias("whole")).select(
        "*", F.when(F.col("text") != "", F.split("text", SPACE)).otherwise(F.array().cast("array<string>")).alias("words")
    )
    last = F.size("words") - REPEAT_WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    counted = words.select(
        "doc_id",
        "lang",
        F.size("words").alias("n_words"),
        F.length(F.concat_ws("", "words")).alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).alias("n_symbols"),
        F.length(F.regexp_replace("text", "[^!]+", "")).alias("n_exclamations"),
        F.filter(F.split("whole", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.transform(starts, lambda k: F.xxhash64(*(F.get("words", k + j) for j in range(REPEAT_WINDOW)))).alias("hashes"),
    )
    ordered, repeated_words = _in_repeated_windows("hashes")
    duplicate_lines = F.size("lines") - F.size(F.array_distinct("lines"))
    counts = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_dup_lines", "n_repeat_words")
    return (
        counted.withColumn("n_dup_lines", duplicate_lines)
        .withColumn("ordered", ordered)
        .withColumn("n_repeat_words", repeated_words)
        .select("doc_id", "lang", *(F.col(c).cast("bigint").alias(c) for c in counts))
    )


def _log_binomial_tail(rejected: Column, good: Column, rate: float) -> Column:
    """Log of the probability of at most ``rejected`` successes in ``good`` trials at ``rate``."""
    odds = F.lit(rate / (1 - rate))
    start = good * F.log1p(F.lit(-rate))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] + F.log((good - k + 1) / k * odds)
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    successes = F.when(rejected > 0, F.sequence(F.lit(1).cast("bigint"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(successes, F.struct(start.alias("term"), start.alias("total")), add, lambda state: state["total"])


# A combination takes one cut-off of each measure, or none.
COMBINATIONS = math.prod(len(cutoffs) + 1 for cutoffs in CUTOFFS.values())


def _cutoff_places(combination: Column) -> dict[str, Column]:
    """Which cut-off of each measure a combination takes, by its place; the place after
    the last means none."""
    places, step = {}, 1
    for name, cutoffs in CUTOFFS.items():
        places[name] = F.floor(combination / step) % (len(cutoffs) + 1)
        step *= len(cutoffs) + 1
    return places


def _tried(held_out: DataFrame) -> DataFrame:
    """(lang, combination, good, rejected, caught) for every combination of cut-offs.

    Documents are first counted by how many cut-offs of each measure they exceed, so
    that the combinations are tried on a few counts, however many documents there are.
    """
    exceeded = {
        name: sum((F.coalesce(F.expr(MEASURES[name]) > cutoff, F.lit(False)).cast("int") for cutoff in cutoffs), F.lit(0))
        for name, cutoffs in CUTOFFS.items()
    }
    counts = held_out.groupBy("lang", (F.col("quality") == 1).alias("is_good"), *(c.alias(name) for name, c in exceeded.items())).agg(
        F.count("*").alias("documents")
    )
    rejects = F.lit(False)
    for name, place in _cutoff_places(F.col("combination")).items():
        rejects = rejects | (F.col(name) > place)
    tries = counts.withColumn("combination", F.explode(F.sequence(F.lit(0), F.lit(COMBINATIONS - 1)))).withColumn("rejects", rejects)
    return tries.groupBy("lang", "combination").agg(
        *(
            F.coalesce(F.sum(F.when(F.expr(which), F.col("documents"))), F.lit(0)).alias(name)
            for name, which in {"good": "is_good", "rejected": "is_good and rejects", "caught": "not is_good and rejects"}.items()
        )
    )


def _in_strata(counts: DataFrame, tests: int, false_rejection: float, confidence_error: float) -> DataFrame:
    """``counts`` with ``stratum``, in which a language's cut-offs are proven, and
    ``allowed``, the log of the error allowed to each proof.

    A language whose good documents can't prove a cut-off, even if none is rejected,
    is in the shared stratum, the empty array.  If all of these together are still too
    few, the smallest other language joins them.  There are never more strata than languages.
    """
    languages = counts.groupBy("lang").agg(F.max("good").alias("known"))
    row = languages.agg(F.sort_array(F.collect_list(F.struct("known", "lang"))).alias("languages"))
    allowed = F.log(F.lit(confidence_error) / (tests * F.greatest(F.size("languages"), F.lit(1))))
    placed = row.select("languages", allowed.alias("allowed"), F.posexplode("languages").alias("at", "language"))
    needed = F.col("allowed") / math.log1p(-false_rejection)
    smaller = F.aggregate(F.slice("languages", F.lit(1), F.col("at")), F.lit(0).cast("bigint"), lambda n, x: n + x["known"])
    shared = (F.col("language.known") < needed) | (smaller < needed)
    stratum = F.when(shared, F.array().cast("array<string>")).otherwise(F.array("language.lang"))
    strata = placed.select("allowed", stratum.alias("stratum"), F.col("language.lang").alias("same"))
    return counts.join(strata, F.col("lang").eqNullSafe(F.col("same"))).drop("same")


def proven_cutoffs(
    measures: DataFrame, labels: DataFrame, false_rejection: float = 0.01, confidence_error: float = 0.05
) -> DataFrame:
    """(lang, combination): for each language the most useful combination of cut-offs
    that is proven to reject at most a share ``false_rejection`` of the
    good documents (``quality`` 1 in ``labels``) that the base rules keep.

    For languages with few labels the share is that of all of them together.
    Languages without any label have no cut-off, as nothing is known of their texts.
    All proofs together are wrong with probability ``confidence_error`` at most.
    A language whose every combination rejects more good than bad documents is left out.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = stored(_tried(measures.where(~base_failed()).join(known, "doc_id")), "tried-cutoffs")
    together = _in_strata(counts, COMBINATIONS, false_rejection, confidence_error).groupBy("stratum", "allowed", "combination").agg(
        *(F.sum(c).alias(c) for c in ("good", "rejected", "caught")), F.collect_list(F.struct("lang")).alias("members")
    )
    possible = F.col("rejected") <= F.col("good") * false_rejection  # more can't pass; spares long sums
    return (
        together.where(possible & (F.col("caught") > F.col("rejected")))
        .where(_log_binomial_tail(F.col("rejected"), F.col("good"), false_rejection) <= F.col("allowed"))
        .groupBy("stratum")
        .agg(F.max(F.struct(F.col("caught") - F.col("rejected"), "combination"))["combination"].alias("combination"), F.first("members").alias("members"))
        .select(F.inline("members"), "combination")
    )


def base_failed() -> Column:
    """Too short, or more than half of the words lie in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judged(measures: DataFrame, labels: DataFrame, false_rejection: float = 0.01) -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``."""
    chosen = proven_cutoffs(measures, labels, false_rejection).withColumnRenamed("lang", "_lang")
    within = F.lit(True)
    for name, place in _cutoff_places(F.col("combination")).items():
        cutoff = F.get(F.array(*map(F.lit, CUTOFFS[name])), place.cast("int"))  # null if there is none
        within = within & ~F.coalesce(F.expr(MEASURES[name]) > cutoff, F.lit(False))
    return (
        measures.join(chosen, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & within)
        .drop("_lang", "combination")
    )


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    Null, empty and blank texts have no words and fail the base rules.  A null
    language counts as a language of its own.  Without labels no cut-off can be proven
    and the base rules alone decide.  Rows that repeat a doc_id are each judged by their
    own text; columns other than doc_id, text and lang are ignored.
    """
    return judged(stored(text_measures(docs), "text-measures"), labels)


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts of all documents, with cut-offs proven on the labelled ones."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality_verdicts(documents, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_exclamations"
    )
