"""From raw documents to token ids: filter, de-duplicate, mix and encode.

``run`` applies the stages of STAGES to the table ``documents``.  Each stage takes
all documents that the one before it kept, and is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.line_dedup import without_repeated_lines
from starforge.llm.mixing import taken_words
from starforge.llm.pieces import encoded, model_content
from starforge.llm.quality_rules import quality_verdicts
from starforge.llm.simhash import near_duplicate_groups
from starforge.llm.tables import read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    verdicts = quality_verdicts(docs, read_table(spark, tables_dir, "labels"))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take repeated passages out of the texts, and documents that were nothing else."""
    cleaned = without_repeated_lines(docs, keep_emptied=False)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and
    one of them where several rows have that id."""
    versioned = docs.withColumn("version", F.xxhash64("text"))
    groups = near_duplicate_groups(versioned, carry=("version",))
    first = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.min("version").alias("version"))
    kept = versioned.join(first, ["doc_id", "version"], "left_semi")
    return kept.dropDuplicates(["doc_id", "version"]).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights.

    A document that the mix takes in part is kept if it takes at least half.
    """
    versioned = docs.withColumn("version", F.xxhash64("text"))
    taken = taken_words(versioned, carry=("version",)).select("doc_id", "version", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    repeated = versioned.join(taken.where("copies > 0"), ["doc_id", "version"])
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids."""
    return encoded(docs, model_content())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
