"""Toxicity by a weighted finite-state grammar over clauses.

A first transducer turns words into classes: insult, threat, person, negation,
reported speech.  A second one matches clauses of these classes, so that a word
counts by how it is used: aimed at a person, negated, quoted from someone, or
plain.  The document's score is a logistic function of its matched clauses.

Which words are insults, beyond a few that are built in, and what each kind of
clause weighs is learned from labelled documents.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.labelled import fold, labelled_sample
from starforge.llm.tables import read_table
from starforge.session import ship_code

# Word classes in English, German, French and Spanish.
CLASSES = {
    "I": "idiot idiots moron morons scum loser losers stupid pathetic worthless disgusting trash idioten dummkopf abschaum connard imbécile imbécil estúpido basura",
    "T": "kill hurt shoot stab töten umbringen verletzen tuer frapper matar golpear",
    "P": "you your he she they them du ihr dich tu vous toi tú usted ustedes ellos",
    "N": "not never nobody isn't aren't don't nicht kein keine nie jamais nunca",
    "R": "said says called quoted wrote reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
TOKEN = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?|[.!?;\n]")

# Clauses over word classes; "-" is any other word, "." the end of a clause.
GRAMMAR = re.compile(
    r"(?P<reported>R[-PN]{0,6}[IT])|(?P<negated>N[-P]{0,2}[IT])|(?P<aimed>P-{0,3}[IT]|[IT]-{0,2}P)|(?P<plain>[IT])"
)
KINDS = ("reported", "negated", "aimed", "plain")
# Weights of these kinds for insults, then for threats, and the constant.  Labels change
# them as far as labelled texts have such clauses.
DEFAULT_WEIGHTS = (0.5, 0.5, 3.0, 2.5, 0.3, 0.3, 3.5, 0.3, -3.0)

STEMS = (4, 5, 6)
LEARNING_DOCUMENTS = 4_000


class Lexicon(NamedTuple):
    words: dict[str, str]
    stems: frozenset[str]


BUILT_IN = Lexicon({word: symbol for symbol, words in CLASSES.items() for word in words.split()}, frozenset())


def word_classes(lexicon: Lexicon) -> Callable[[str], str]:
    """The first transducer: from a word to its class."""

    @lru_cache(maxsize=1 << 17)
    def symbol(word: str) -> str:
        if word in ".!?;\n":
            return "."
        if found := lexicon.words.get(word):
            return found
        return "I" if any(word[:n] in lexicon.stems for n in STEMS) else "-"

    return symbol


def clause_counts(text: str | None, symbol: Callable[[str], str]) -> list[int]:
    """How many clauses of each kind a text has, those with insults first, then threats."""
    classes = "".join(map(symbol, TOKEN.findall((text or "").lower())))
    found = Counter(("T" in m.group(), m.lastgroup) for m in GRAMMAR.finditer(classes))
    return [found[threat, kind] for threat in (False, True) for kind in KINDS]


def learned_lexicon(texts: Iterable[str], labels: Iterable[int], least_documents: int = 4, least_share: float = 0.95) -> Lexicon:
    """The built-in words and those that mark toxic documents.

    Candidates are words and stems that occur in toxic documents nearly alone.
    The one found in most toxic documents that have fewer than two marks so far is
    taken, again and again, until it adds too few.
    """
    toxic: dict[str, set[int]] = defaultdict(set)
    clean: Counter[str] = Counter()
    for k, (text, label) in enumerate(zip(texts, labels)):
        words = {w for w in TOKEN.findall(text.lower()) if len(w) >= STEMS[0]}
        terms = words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n}
        if label:
            for term in terms:
                toxic[term].add(k)
        else:
            clean.update(terms)
    open_documents = {t: set(d) for t, d in toxic.items() if len(d) >= least_documents and len(d) >= least_share * (len(d) + clean[t])}
    marks: Counter[int] = Counter()
    chosen: list[str] = []
    while open_documents:
        best = max(open_documents, key=lambda t: (len(open_documents[t]), -len(t), t))
        if len(open_documents[best]) < least_documents:
            break
        chosen.append(best)
        marks.update(toxic[best])
        done = {k for k in open_documents.pop(best) if marks[k] >= 2}
        if done:
            for documents in open_documents.values():
                documents -= done
    words = {t: "I" for t in chosen if not t.endswith("*")}
    return Lexicon(words | BUILT_IN.words, frozenset(t[:-1] for t in chosen if t.endswith("*")))


def clause_weights(counts: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression, by Newton steps, on the logarithm of the counts.

    ``penalty`` draws the weights to the default ones, which stay for kinds without examples.
    """
    usual = np.array(DEFAULT_WEIGHTS)
    if len(set(labels.tolist())) < 2:
        return usual
    x = np.column_stack([np.log1p(counts), np.ones(len(counts))])
    weights, ridge = usual.copy(), penalty * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve(x.T * (p * (1 - p)) @ x + ridge, x.T @ (labels - p) - ridge @ (weights - usual))
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(texts: list[str], labels: list[int]) -> tuple[Lexicon, np.ndarray]:
    """Learn the lexicon on every other document and the weights on the rest."""
    lexicon = learned_lexicon(texts[::2], labels[::2])
    symbol = word_classes(lexicon)
    counts = np.array([clause_counts(t, symbol) for t in texts[1::2]]).reshape(-1, 2 * len(KINDS))
    return lexicon, clause_weights(counts, np.array(labels[1::2]))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, higher for texts likelier to be toxic.

    The lexicon and weights are learned from up to about LEARNING_DOCUMENTS toxic
    and as many other documents of ``labels``; without labels the built-in ones
    are used.  Null and empty texts get the score of a text without insults.
    Only the text has a part in the score.
    """
    ship_code(sys.modules[__name__])
    sample = labelled_sample(docs, labels, "toxic", LEARNING_DOCUMENTS)
    lexicon, weights = fit(sample["text"].tolist(), sample["label"].tolist())
    model = docs.sparkSession.sparkContext.broadcast((*lexicon, weights))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        words, stems, weights = model.value
        symbol = word_classes(Lexicon(words, stems))
        counts = np.array([clause_counts(t, symbol) for t in texts]).reshape(-1, 2 * len(KINDS))
        return pd.Series(1 / (1 + np.exp(-(np.log1p(counts) @ weights[:-1] + weights[-1]))))

    return docs.withColumn("score", score("text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned on two thirds of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = toxicity(docs.select("doc_id", "text"), labels.where(fold(F.col("doc_id"), 3) != 1))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
