"""Text quality by the votes of the most similar labelled documents.

A document is described by its words, by their forms (letter case, digits and
punctuation, not the letters themselves) and by how often a word repeats the one
before.  A singular value decomposition of a labelled sample turns these counts
into short latent-semantic vectors.  Every document is compared with all
labelled vectors, block by block, and its nearest ones vote with their labels,
weighted by cosine similarity.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable
from functools import lru_cache
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.labelled import fold, labelled_sample
from starforge.llm.tables import read_table
from starforge.session import ship_code

LEARNING_DOCUMENTS = 3_000
# The most frequent word forms and words of the labelled sample that vectors are made of.
FORMS, WORDS = 1_000, 1_000
DIMENSIONS = 24
NEIGHBOURS = 25
DOCUMENTS_AT_ONCE = 512
# Similarities are raised to this power, so that close neighbours outweigh others.
SHARPNESS = 8

_FORMS = [(re.compile(r"[^\W\d_]*[a-zß-ÿ][^\W\d_]*"), "a"), (re.compile(r"[^\W\d_]*[A-ZÀ-Þ][^\W\d_]*"), "A"), (re.compile(r"\d+"), "0")]


def form(word: str) -> str:
    """A word's form: "Word." is "a.", "WORD!!" is "A!!", "a1" is "a0"."""
    for letters, mark in _FORMS:
        word = letters.sub(mark, word)
    return word


def term_counts(text: str | None, form: Callable[[str], str] = form) -> Counter[str]:
    """Forms as they are, words in lower case after a space."""
    words = (text or "").split()
    counts = Counter(map(form, words))
    for word, n in Counter(words).items():
        counts[f" {word.lower()}"] += n
    if repeats := sum(map(eq, words, words[1:])):
        counts["same again"] = repeats
    return counts


class Space(NamedTuple):
    """Latent-semantic space with the labelled documents in it."""

    terms: dict[str, int]
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


def _shares(texts: list[str | None], terms: dict[str, int]) -> np.ndarray:
    """Square roots of each term's share in a text; a row of zeros for no words."""
    known_form = lru_cache(maxsize=1 << 17)(form)
    out = np.zeros((len(texts), len(terms)), np.float32)
    for row, text in zip(out, texts):
        counts = term_counts(text, known_form)
        for term, n in counts.items():
            if (k := terms.get(term)) is not None:
                row[k] = n
        row /= max(1, counts.total())
    return np.sqrt(out)


def fit(texts: list[str], labels: list[int]) -> Space:
    found = Counter(term for text in texts for term in term_counts(text))
    frequent = sorted(found, key=lambda term: (-found[term], term))
    forms, words = ([t for t in frequent if t.startswith(" ") == is_word] for is_word in (False, True))
    terms = {term: k for k, term in enumerate(forms[:FORMS] + words[:WORDS])}
    rarity = np.array([np.log((1 + len(texts)) / (1 + found[t])) + 1 for t in terms], np.float32)
    weighted = _shares(texts, terms) * rarity
    if weighted.size:
        _, directions = np.linalg.eigh(weighted.T @ weighted)
        axes = rarity[:, None] * directions[:, ::-1][:, :DIMENSIONS]
    else:
        axes = np.zeros((len(terms), 1), np.float32)
    return Space(terms, axes, _unit(_shares(texts, terms) @ axes), np.array(labels, np.float32))


def votes(texts: list[str | None], space: Space) -> np.ndarray:
    """The weighted share of label 1 among each text's nearest labelled documents."""
    if not len(space.labels):
        return np.full(len(texts), 0.5)
    out = []
    for start in range(0, len(texts), DOCUMENTS_AT_ONCE):
        similar = _unit(_shares(texts[start : start + DOCUMENTS_AT_ONCE], space.terms) @ space.axes) @ space.vectors.T
        k = min(NEIGHBOURS, similar.shape[1])
        nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(similar, nearest, 1), 1e-3).astype(float) ** SHARPNESS
        out.append((weight * space.labels[nearest]).sum(axis=1) / weight.sum(axis=1))
    return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, higher for texts likelier to be good.

    Up to about LEARNING_DOCUMENTS good and as many bad documents of ``labels`` are
    fitted and broadcast.  Null and empty texts are equally far from all of them;
    without labels every score is 0.5.  Only the text has a part in the score.
    """
    ship_code(sys.modules[__name__])
    sample = labelled_sample(docs, labels, "quality", LEARNING_DOCUMENTS)
    space = docs.sparkSession.sparkContext.broadcast(tuple(fit(sample["text"].tolist(), sample["label"].tolist())))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(votes(texts.tolist(), Space(*space.value)), dtype="float64")

    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned on three quarters of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = quality(docs.select("doc_id", "text"), labels.where(fold(F.col("doc_id"), 4) != 2))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
