"""Encoding texts as SentencePiece ids and decoding them again.

No piece of a model's vocabulary runs on from a letter into a following space, so
a text's ids are those of its words, each with the spaces before it, put
together.  Giant documents are therefore cut before spaces into parts that are
encoded on their own, and a word that repeats is encoded once per batch.  Where no
space follows for long, as in Chinese or packed code, a text is cut between two
characters that stand side by side in no piece: no piece can span such a place.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table
from starforge.session import ship_code

MODEL_FILE = "piece_bpe_32k.model"
PART_CHARACTERS = 32_768
LONG_WORD = 1_000
KNOWN_WORDS = 1 << 19
SPACE_MARK = "▁"  # how vocabularies write a space
TEXTS_AT_ONCE = 1_000
# Stands before a text that goes on within a word; of a private range, it joins no piece.
GUARD = "\ue000"
WORDS = re.compile(" *[^ ]+| +")


class Lists:
    """Many short lists of numbers, held end to end."""

    def __init__(self, lists: list, kind: type) -> None:
        self.lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        self.values = np.fromiter(chain.from_iterable(lists), kind, self.lengths.sum())

    def extend(self, other: Lists) -> None:
        self.lengths = np.concatenate([self.lengths, other.lengths])
        self.values = np.concatenate([self.values, other.values])

    def take(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen lists end to end, and the length of each."""
        lengths = self.lengths[chosen]
        before = (self.lengths.cumsum() - self.lengths)[chosen] - (lengths.cumsum() - lengths)
        return self.values[np.arange(lengths.sum()) + np.repeat(before, lengths)], lengths


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values`` with the given counts."""
    upto = np.concatenate([[0], values.cumsum()])
    ends = counts.cumsum()
    return upto[ends] - upto[ends - counts]


class Codec:
    """Encoder and decoder for one model, given as the content of its file."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(k) for k in range(self.model.vocab_size())]
        if any(b == SPACE_MARK != a for name in names for a, b in pairwise(name)):
            raise ValueError("the vocabulary has pieces that run on into a following space")
        self.bytes = Lists([self._bytes_of(k, name) for k, name in enumerate(names)], np.uint8)
        self.byte_ids = {int(name[3:-1], 16): k for k, name in enumerate(names) if self.model.is_byte(k)}
        self.space = self.model.piece_to_id(SPACE_MARK)
        self.guard_ids = len(self.model.encode(GUARD))
        self.places: dict[str, int] = {}
        self.ids = Lists([], np.int32)

    def _bytes_of(self, k: int, name: str) -> bytes:
        if self.model.is_byte(k):
            return bytes([int(name[3:-1], 16)])
        return b"" if self.model.is_control(k) else name.replace(SPACE_MARK, " ").encode()

    def _learn(self, words: set[str]) -> None:
        """Encode the words that aren't known yet, each as it stands after a space."""
        if len(self.places) > KNOWN_WORDS:
            self.places, self.ids = {}, Lists([], np.int32)
        new = [w for w in words if w not in self.places]
        found = self.model.encode(new, num_threads=1)
        for k, word in enumerate(new):
            if not word or SPACE_MARK in word:  # a literal mark must not come back as a space
                found[k] = [self.space, *(self.byte_ids[b] for b in word.encode())]
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.ids.extend(Lists(found, np.int32))

    @staticmethod
    def _words(text: str, continued: bool) -> list[str]:
        """The words, each without the one space before it that encoding puts there."""
        if continued:
            text = text[1:]
        if "  " not in text and not text.startswith(" ") and not text.endswith(" "):
            return text.split(" ") if text or continued else []
        first, *rest = WORDS.findall(text)
        return [first, *(w[1:] for w in rest)]

    def encode(self, texts: list[str], continued: list[bool]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and how many each has; a text may continue another."""
        within = [c and not t.startswith(" ") for t, c in zip(texts, continued)]
        words = [self._words(GUARD + t if w else t, c and not w) for t, c, w in zip(texts, continued, within)]
        self._learn(set(chain.from_iterable(words)))
        counts = np.fromiter(map(len, words), np.int64, len(words))
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        ids, lengths = self.ids.take(places)
        counts = _sums(lengths, counts)
        guarded = np.flatnonzero(within)
        ids = np.delete(ids, ((counts.cumsum() - counts)[guarded, None] + np.arange(self.guard_ids)).ravel())
        counts[guarded] -= self.guard_ids
        return ids, counts

    def decode(self, ids: np.ndarray, counts: np.ndarray, continued: list[bool]) -> list[bytes]:
        """The texts, in UTF-8, of ids as ``encode`` returns them."""
        content, lengths = self.bytes.take(ids)
        ends = _sums(lengths, counts).cumsum()
        whole = content.tobytes()
        # The first piece begins with a space that only a continued text has.
        return [whole[a if c else min(a + 1, b) : b] for a, b, c in zip([0, *ends.tolist()], ends.tolist(), continued)]


def unjoined_place(model: bytes) -> str:
    """A pattern of one character that no piece joins to the one after it."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    after: dict[str, set[str]] = {}
    for k in range(library.vocab_size()):
        for a, b in pairwise(library.id_to_piece(k).replace(SPACE_MARK, " ")):
            after.setdefault(a, set()).add(b)

    def listed(characters: Iterable[str]) -> str:
        return "".join(f"\\x{{{ord(c):x}}}" for c in sorted(characters))

    return "|".join([f"[^{listed(after)}]", *(f"{listed(a)}(?![{listed(found)}])" for a, found in sorted(after.items()))])


def text_parts(docs: DataFrame, unjoined: str, part_characters: int = PART_CHARACTERS) -> DataFrame:
    """``docs`` with ``text`` cut before spaces, and ``part`` counting from 0.

    Words of over LONG_WORD characters are cut after a match of ``unjoined``.
    """
    start = f".{{{part_characters}}}"
    cut = F.regexp_extract_all("text", F.lit(f"(?s){start} *[^ ]{{1,{LONG_WORD}}}(?= )|{start}.*?(?:{unjoined})|.+"), F.lit(0))
    parts = F.when(F.length("text") > part_characters, cut).otherwise(F.array(F.coalesce("text", F.lit(""))))
    return docs.select("doc_id", F.posexplode(parts).alias("part", "text"))


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, part, token_ids, n_tokens and ``exact`` for every document.

    A document of over PART_CHARACTERS characters has several parts, whose ids in
    order are its own.  ``exact`` tells whether decoding gives the text again.  Null
    and empty texts have one part without ids.  Columns of ``docs`` other than
    doc_id and text are ignored.
    """
    ship_code(sys.modules[__name__])
    content = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(content.value)
        for whole in batches:
            for start in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                texts, later = batch["text"].to_pylist(), [p > 0 for p in batch["part"].to_pylist()]
                ids, counts = codec.encode(texts, later)
                exact = [found == text.encode() for found, text in zip(codec.decode(ids, counts, later), texts)]
                lists = pa.ListArray.from_arrays(np.concatenate([[0], counts.cumsum()]).astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["part"], lists, pa.array(counts), pa.array(exact, pa.bool_())],
                    ["doc_id", "part", "token_ids", "n_tokens", "exact"],
                )

    return text_parts(docs, unjoined_place(model)).mapInArrow(encode, "doc_id bigint, part int, token_ids array<int>, n_tokens bigint, exact boolean")


def decoded(tokens: DataFrame, model: bytes) -> DataFrame:
    """doc_id, part and text of encoded parts; joined in order they are the documents."""
    ship_code(sys.modules[__name__])
    content = tokens.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(content.value)
        for batch in batches:
            ids, later = batch["token_ids"], [p > 0 for p in batch["part"].to_pylist()]
            counts = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            texts = [t.decode() for t in codec.decode(ids.flatten().to_numpy(zero_copy_only=False), counts, later)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(texts, pa.string())], ["doc_id", "part", "text"])

    return tokens.select("doc_id", "part", "token_ids").mapInArrow(decode, "doc_id bigint, part int, text string")


def model_content(path: str | None = None) -> bytes:
    """A model file's content; by default MODEL_FILE in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids of all documents."""
    return encoded(read_table(spark, tables_dir, "documents"), model_content())
