"""Packing tokenised documents into training sequences without padding or mixing.

A document of n tokens is cut into pieces whose lengths are powers of two:
as many full-length pieces as fit, then one for each binary digit of the
rest. Every piece is a sequence of its own, so no sequence crosses documents
and none is padded. Batches are drawn from one length at a time (dataset
decomposition, Pouransari et al., 2024), which ``sequence_length`` allows by
a plain filter.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from qastar.llm.inputs import read_table, text_session

MAX_LENGTH = 4096
END_OF_DOCUMENT = 2
# Encoded words that one Python worker remembers during a task, and from one task to the next; past this it
# keeps the most used. Spark reuses workers for other jobs, where what they remember only takes memory.
REMEMBERED_WORDS = 2_000_000
KEPT_WORDS = 200_000


class WordEncoder:
    """Encodes texts with a vocabulary whose tokens never cross a space, each distinct word once.

    Words recur, so most of them only cost a lookup. ``ids`` holds the token
    ids of all words remembered, end to end; word i's begin at ``first[i]``.
    ``uses`` counts how often each word was met.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark_id, self.mark = max((i, str(t)) for i, t in (
            (i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items()))
        split = self.tokenizer.pre_tokenizer
        self.signs_apart = split is not None and all(len(split.pre_tokenize_str(t)) == 2 for t in ("a,", "a."))
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.first = np.zeros(1, dtype=np.int64)
        self.uses = np.zeros(0, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new ``words``.

        If the vocabulary splits a comma or full stop from the letter before it, a word that ends so has the ids
        of the rest and of the sign.
        """
        new = set(words)
        signed = [w for w in new if w.endswith((",", ".")) and w[-2:-1].isascii() and w[-2:-1].isalpha()] if self.signs_apart else []
        if signed:
            new = new.difference(signed).union([w[:-1] for w in signed], ",.").difference(self.places)
        # A hundred or so words go through the tokenizer as one text, with a special token after each.
        marked = [w for w in new if self.mark in w]
        plain = list(new.difference(marked))
        texts = [self.mark.join([*plain[i:i + 128], ""]) for i in range(0, len(plain), 128)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([*found, np.zeros(0, np.uint32)])
        ends = np.flatnonzero(ids == self.mark_id)
        rest = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in marked]
        self._add(plain, np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
        self._add(marked, np.array([i for x in rest for i in x], np.uint32), np.array([len(x) for x in rest], np.int64))
        if signed:
            ids, ends = self._ids_of(np.array([(self.places[w[:-1]], self.places[w[-1]]) for w in signed]).ravel())
            self._add(signed, ids, np.diff(ends[1::2], prepend=0))

    def _add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(lengths)])

    def _ids_of(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of the words with the numbers ``at``, end to end, and where each word's end."""
        first, n = self.first[at], self.first[at + 1] - self.first[at]
        ends = np.cumsum(n)
        return self.ids[np.repeat(first - ends + n, n) + np.arange(n.sum())], ends

    def rest(self, kept_words: int = KEPT_WORDS) -> None:
        """End a task: remember no more than the ``kept_words`` words used most."""
        if len(self.places) > kept_words:
            kept = np.sort(np.argsort(-self.uses, kind="stable")[:kept_words])
            words = list(self.places)
            self.places = {words[i]: place for place, i in enumerate(kept.tolist())}
            self.ids, ends = self._ids_of(kept)
            self.first = np.concatenate([[0], ends])
            # Older uses count less, so that words of other texts can take their place.
            self.uses = self.uses[kept] // 2

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text and the id that ends a document; a null text has only the latter."""
        if len(self.places) > REMEMBERED_WORDS:
            self.rest()
        words = [(t or "").replace("\n", " ").split(" ") for t in texts]
        flat = list(chain.from_iterable(words))
        at = np.fromiter(map(self.places.get, flat, repeat(-1)), np.int64, len(flat))
        unknown = np.flatnonzero(at < 0)
        if len(unknown):
            missing = [flat[i] for i in unknown.tolist()]
            self._learn(missing)
            at[unknown] = [self.places[w] for w in missing]
        met = np.bincount(at, minlength=len(self.places))
        met[:len(self.uses)] += self.uses
        self.uses = met
        ids, ends = self._ids_of(at)
        last = ends[np.cumsum([len(own) for own in words], dtype=np.int64) - 1]
        return [np.append(own, np.uint32(END_OF_DOCUMENT)) for own in np.split(ids, last)[:-1]]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for a Python worker. Spark has a task for every core, so the tokenizer's own threads are off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def piece_lengths(n_tokens: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Powers of two that sum to ``n_tokens``, the longest first."""
    full, rest = divmod(n_tokens, max_length)
    return [max_length] * full + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_path: str, max_length: int = MAX_LENGTH) -> DataFrame:
    """One row per piece: doc_id, start, length, sequence_id, offset, sequence_length, doc_tokens and ids.

    ``max_length`` is a power of two. ``start`` counts the document's tokens
    before the piece, and ``doc_tokens`` all of them with its end mark. Null
    and empty texts give one piece, the end mark. Rows that repeat a doc_id,
    or have none, are packed each on its own. Only ``doc_id`` and ``text`` of
    ``docs`` are read. ``tokenizer_path`` must be readable on every executor.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    text_session(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {name: [] for name in ("doc_id", "start", "length", "doc_tokens", "ids")}
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   word_encoder(tokenizer_path).encode(batch.column("text").to_pylist())):
                start = 0
                for length in piece_lengths(len(ids), max_length):
                    for name, value in zip(rows, (doc_id, start, length, len(ids), ids[start:start + length])):
                        rows[name].append(value)
                    start += length
            ends = np.cumsum([0, *rows["length"]])
            ids = np.concatenate(rows["ids"]) if rows["ids"] else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(rows[name], pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))],
                names=list(rows))
        word_encoder(tokenizer_path).rest()

    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids array<int>")
    return pieces.select(
        "doc_id", "start", "length", F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"), F.col("length").alias("sequence_length"), "doc_tokens", "ids")


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of token ids written as little-endian unsigned 32-bit numbers."""
    @F.arrow_udf(LongType())
    def crc(lists: pa.Array) -> pa.Array:
        values, ends = lists.flatten().to_numpy().astype("<u4"), np.cumsum(lists.value_lengths().to_numpy())
        return pa.array([zlib.crc32(part) for part in np.split(values, ends[:-1])], pa.int64())

    return crc(ids)


def document_packing(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document, its token ids given as their CRC-32.

    The vocabulary defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack(read_table(spark, root, "documents"), path)
    return pieces.withColumn("ids_crc32", ids_crc32(F.col("ids"))).drop("ids")
