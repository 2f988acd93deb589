"""Bounded samples of labelled documents to fit small models on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Longer documents are scored like any other, but models are not fitted on them.
LONGEST_SAMPLE = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by its id alone."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pd.DataFrame:
    """(text, label) of about ``per_class`` documents for each of the labels 0 and 1.

    Drawn by a hash of doc_id, so that the same tables give the same sample.  Both
    its rows and their lengths are bounded, whatever the size of the tables.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("label"))
    sizes = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("label") == 1, per_class / max(1, sizes.get(1, 0))).otherwise(per_class / max(1, sizes.get(0, 0)))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # The drawn ids are about 2 * per_class, so the texts need not move to meet them.
    chosen = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where(F.length("text") <= LONGEST_SAMPLE)
    return chosen.select("doc_id", "text", F.col("label").cast("int").alias("label")).toPandas().sort_values("doc_id", ignore_index=True)
