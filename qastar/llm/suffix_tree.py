"""Scoring texts with probabilistic suffix trees over words and over letters.

A suffix tree (Ron, Singer and Tishby, 1996) predicts the next symbol from the
longest context it knows. Contexts grow backwards, one symbol at a time. One
is kept only if it is frequent and its next symbols are distributed
differently from those of the next shorter context; shorter contexts smooth
longer ones.

One tree predicts a word from up to two words before it. Below it stand the
words' own frequencies, and below these a tree over letters, which gives a
word that training never saw the probability of its spelling.

The size of both trees is bounded by the frequency that a context needs,
whatever the corpus. The table of words grows with it and stays distributed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.llm.inputs import read_table, text_session
from qastar.llm.tables import stored
from qastar.llm.words import hash_words

_BEGIN, _SPACE, _END = 2, 0x20, 3
_END_WORD = "\x03"
_LIKE_THE_END = re.compile(r"(?<![^\x20\x09-\x0D])\x03+(?![^\x20\x09-\x0D])")

# A word's number takes 21 bits, so three of them fit in a window of 64.
_LETTER_BITS, _WORD_BITS = 8, 21
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class SuffixTreeOptions:
    """``frequency`` bounds the letter tree: a context needs that share of all bytes, a next byte a sixteenth of it.

    ``gain`` is how many nats of the training text a context must save.
    Words with a share of ``common`` or more, at most its reciprocal in
    number, have a number below 2^21 and are looked up in every task; rarer
    ones are joined. A run of up to ``word_depth`` words and a next word needs
    a share of ``word_frequency``; each next word seen gives up ``discount``
    of its count to those not seen.
    """

    depth: int = 7
    frequency: float = 1e-5
    gain: float = 4.0
    prior: float = 1.0
    common: float = 5e-7
    word_depth: int = 2
    word_frequency: float = 2e-7
    discount: float = 0.75


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(present, place) of ``keys`` in a sorted ``table``."""
    if not len(table):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``_CHUNK_BYTES``, so that repeats within one are counted before the shuffle."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.nbytes for b in waiting) >= _CHUNK_BYTES:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting = []
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _ended(texts: list[str]) -> list[str]:
    """``texts`` with the end mark as their last word. A text's own words of such characters get one more of them."""
    return [f"{_LIKE_THE_END.sub(lambda m: m[0] + _END_WORD, t) if _END_WORD in t else t} {_END_WORD}" for t in texts]


def word_windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word, window): for each byte of each word, and the space after it, that byte and up to seven before it.

    A window is a 64-bit number with the predicted byte last. ``_END_WORD``
    stands for the end of a text and is a single byte without a space.
    """
    parts = [bytes([_BEGIN, _END]) if w == _END_WORD else bytes([_BEGIN]) + w.encode("utf-8", "surrogatepass") + b" "
             for w in words]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint64)
    lengths = np.array([len(p) for p in parts], dtype=np.int64)
    of = np.repeat(np.arange(len(parts)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    windows = data.copy()
    for back in range(1, 8):
        inside = np.flatnonzero(place >= back)
        windows[inside] |= data[inside - back] << np.uint64(8 * back)
    return of[place > 0], windows[place > 0]


class SuffixTree:
    """Chances of a next symbol after its context.

    ``grams[d]`` holds sorted windows of d + 1 symbols and their counts;
    ``root`` has the chance of each symbol without a context. Contexts that
    occur ``least`` times and save ``gain`` nats are kept.
    """

    def __init__(self, bits: int, root: np.ndarray, grams: list[tuple[np.ndarray, np.ndarray]], least: float,
                 gain: float, prior: float, discount: float = 0.0) -> None:
        self.bits, self.root = bits, root
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for d, (keys, n) in enumerate(grams[1:], 1):
            # Windows are sorted, so those with the same context stand together.
            contexts = keys >> np.uint64(bits)
            new = np.diff(contexts, prepend=~contexts[:1]) != 0
            contexts, of = contexts[new], np.cumsum(new, dtype=np.int32) - np.int32(1)
            known = np.bincount(of, weights=n, minlength=len(contexts))
            # A context of d symbols is itself a window of the level below.
            present, at = _find(grams[d - 1][0], contexts)
            times = np.zeros(len(contexts))
            times[present] = grams[d - 1][1][at[present]]
            times = np.maximum(times, known)
            shorter = self.probability(self._last(keys, d))
            rest = (times - known + prior + discount * np.bincount(of, minlength=len(contexts))) / (times + prior)
            p = (n - discount) / (times[of] + prior) + rest[of] * shorter
            saved = np.bincount(of, weights=n * np.log(p / shorter), minlength=len(contexts))
            kept = (times >= least) & (saved >= gain)
            self.levels.append((contexts[kept], rest[kept], keys[kept[of]], p[kept[of]]))

    def _last(self, windows: np.ndarray, n: int) -> np.ndarray:
        return windows & np.uint64((1 << self.bits * n) - 1)

    def probability(self, windows: np.ndarray) -> np.ndarray:
        """The chance of each window's last symbol after the symbols before it."""
        p = self.root[self._last(windows, 1).astype(np.int64)]
        for d, (contexts, rest, keys, known) in enumerate(self.levels, 1):
            cut = self._last(windows, d + 1)
            present, at = _find(contexts, cut >> np.uint64(self.bits))
            there = np.flatnonzero(present)
            seen, place = _find(keys, cut[there])
            p[there] *= rest[at[there]]
            p[there[seen]] = known[place[seen]]
        return p


def score_words(tree: SuffixTree, words: list[str]) -> np.ndarray:
    """log10 probability of the spelling of each word."""
    of, windows = word_windows(words)
    distinct, at = np.unique(windows, return_inverse=True)
    return np.bincount(of, weights=np.log10(tree.probability(distinct))[at], minlength=len(words))


def learn_spelling(spark: SparkSession, words: DataFrame, options: SuffixTreeOptions) -> SuffixTree:
    """Grow the tree over letters from a table of (word, n)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            of, windows = word_windows(batch.column("word").to_pylist())
            keys, at = np.unique(windows, return_inverse=True)
            n = np.bincount(at, weights=batch.column("n").to_numpy()[of], minlength=len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    windows = words.where("n > 0").select("word", F.col("n").cast("double").alias("n")).mapInArrow(cut, "key long, n double")
    windows = stored(spark, windows.groupBy("key").agg(F.sum("n").alias("n")), "windows")
    total = windows.agg(F.sum("n")).first()[0] or 0.0
    grams = []
    for d in range(options.depth + 1):
        key = F.col("key").bitwiseAND(F.lit((1 << 8 * (d + 1)) - 1)) if d < 7 else F.col("key")
        # Windows that begin before the word have a zero byte in front and know no context of this length.
        full = F.shiftrightunsigned("key", 8 * d).bitwiseAND(F.lit(255)) != 0
        grams.append(_frequent(windows.where(full).select(key.alias("key"), "n"), total * options.frequency / 16))
    root = np.full(256, 1.0)
    root[grams[0][0].astype(np.int64)] += grams[0][1]
    n_words = float(words.agg(F.sum("n")).first()[0] or 0)
    # No window ends with the start of a word, but contexts begin with it.
    at = np.searchsorted(grams[0][0], np.uint64(_BEGIN))
    grams[0] = np.insert(grams[0][0], at, np.uint64(_BEGIN)), np.insert(grams[0][1], at, n_words)
    return SuffixTree(_LETTER_BITS, root / root.sum(), grams, options.frequency * total, options.gain, options.prior)


def _frequent(counted: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys that occur ``least`` times or more, and how often; ``counted`` has parts of the counts."""
    table = counted.groupBy("key").agg(F.sum("n").cast("double").alias("n")).where(F.col("n") >= least).toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy()[order]


def text_windows(codes: pa.ListArray, depth: int) -> np.ndarray:
    """For each word number in ``codes``, it and up to ``depth`` before it in the same text, the last word lowest.

    A rare word has the number 0 and hides what lies before it.
    """
    flat = codes.flatten().to_numpy().astype(np.uint64)
    lengths = np.diff(codes.offsets.to_numpy())
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    windows, open_ = flat.copy(), np.ones(len(flat), dtype=bool)
    for back in range(1, depth + 1):
        before = np.concatenate([np.zeros(min(back, len(flat)), np.uint64), flat[:-back]])
        open_ &= (place >= back) & (before > 0)
        windows |= np.where(open_, before, np.uint64(0)) << np.uint64(_WORD_BITS * back)
    return windows


def learn_phrases(spark: SparkSession, texts: DataFrame, words: tuple[np.ndarray, np.ndarray], total: float,
                  options: SuffixTreeOptions) -> SuffixTree:
    """Grow the tree over words from ``texts`` (codes: word numbers in order).

    ``words`` has the count and the chance of each word number. A run of
    words is counted only where both runs that are one word shorter are
    frequent, since no other can be.
    """
    counts, root = words
    grams = [(np.arange(1, len(counts), dtype=np.uint64), counts[1:])]
    least = options.word_frequency * total
    for d in range(1, options.word_depth + 1):
        shorter = spark.sparkContext.broadcast(grams[-1][0])

        def count(batches: Iterator[pa.RecordBatch], d: int = d, shorter=shorter) -> Iterator[pa.RecordBatch]:
            for batch in _chunks(batches):
                windows = text_windows(batch.column("codes"), d)
                windows = windows[(windows >> np.uint64(_WORD_BITS * d) > 0) & (_last_word(windows) > 0)]
                if d > 1:
                    windows = windows[_find(shorter.value, windows >> np.uint64(_WORD_BITS))[0]]
                    windows = windows[_find(shorter.value, windows & np.uint64((1 << _WORD_BITS * d) - 1))[0]]
                keys, n = np.unique(windows, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

        grams.append(_frequent(texts.select("codes").mapInArrow(count, "key long, n long"), least))
    return SuffixTree(_WORD_BITS, root, grams, least, options.gain, options.prior, options.discount)


def _last_word(windows: np.ndarray) -> np.ndarray:
    return windows & np.uint64((1 << _WORD_BITS) - 1)


def score_texts(docs: DataFrame, held_out: Column, options: SuffixTreeOptions = SuffixTreeOptions()) -> DataFrame:
    """Score every text with trees grown from the texts for which ``held_out`` is false.

    Returns one row per row of ``docs``: doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score and score. Tokens are the words and one end
    mark; a null or empty text has only the latter. ``score`` is the log10
    probability of the tokens by the trees, ``base_score`` that by their
    smoothed counts alone. A null ``held_out`` counts as false.
    """
    spark = text_session(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce("text", F.lit("")).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            found = hash_words(_ended(batch.column("text").to_pylist()), small_letters=True)
            _, first, of = np.unique(found.hashes, return_index=True, return_inverse=True)
            trained = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            n = np.bincount(of, weights=trained[found.text_of], minlength=len(first)).astype(np.int64)
            data = found.data.tobytes()
            words = [data[a:b] for a, b in zip(found.start[first].tolist(), found.end[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)], names=["word", "n"])

    words = texts.select("held_out", "text").mapInArrow(count_words, "word string, n long")
    words = stored(spark, words.groupBy("word").agg(F.sum("n").alias("n")), "words")
    train, distinct, once, twice = words.where("n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.expr("if(n = 1, 1, null)")),
        F.count(F.expr("if(n = 2, 1, null)"))).first()
    # Seen words give up a part of a count each, which all words share by the probability of their letters.
    discount = once / max(1, once + 2 * twice)
    spelling = spark.sparkContext.broadcast(
        learn_spelling(spark, words.select("word", F.expr("int(n > 0)").alias("n")), options))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            own, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            shared = (1 + discount * distinct) * 10 ** score_words(spelling.value, own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hash_words(own).hashes.view(np.int64)), batch.column("n"),
                 pa.array(np.log10((np.maximum(n - discount, 0) + shared) / (train + 1)))],
                names=["hash", "n", "score"])

    scored = stored(spark, words.mapInArrow(weigh, "hash long, n long, score double"), "scored-words")
    table = scored.where(F.col("n") >= max(1.0, train * options.common)).toPandas().sort_values("hash")
    hashes, counts = table["hash"].to_numpy(), np.concatenate([[0.0], table["n"].to_numpy()])
    common = spark.sparkContext.broadcast((hashes, np.log10(counts + 1)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, logs = common.value
        for batch in batches:
            found = hash_words(_ended(batch.column("text").to_pylist()), small_letters=True)
            own, of, n_rows = found.hashes.view(np.int64), found.text_of, batch.num_rows
            present, at = _find(hashes, own)
            codes = np.where(present, at + 1, 0)
            ends = [np.concatenate([[0], np.cumsum(np.bincount(t, minlength=n_rows))]) for t in (of, of[~present])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"),
                 pa.array(np.bincount(of, minlength=n_rows)), pa.array(np.bincount(of[present], minlength=n_rows)),
                 pa.array(np.bincount(of, weights=logs[codes], minlength=n_rows)),
                 pa.ListArray.from_arrays(pa.array(ends[0], pa.int32()), pa.array(codes, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(ends[1], pa.int32()), pa.array(own[~present]))],
                names=["doc_id", "held_out", "n_tokens", "n_known", "logs", "codes", "rare"])

    rows = texts.mapInArrow(look_up, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                     "logs double, codes array<int>, rare array<long>")
    rows = stored(spark, rows.withColumn("row", F.monotonically_increasing_id()), "word-numbers")
    # A rare word's own chance comes from the join below; here it counts as one.
    chances = np.concatenate([[1.0], 10 ** table["score"].to_numpy()])
    phrases = spark.sparkContext.broadcast(
        learn_phrases(spark, rows.where("not held_out"), (counts, chances), train, options))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("codes")
            logs = np.log10(phrases.value.probability(text_windows(codes, options.word_depth)))
            of = np.repeat(np.arange(batch.num_rows), np.diff(codes.offsets.to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc_id", "held_out", "n_tokens", "n_known", "logs")),
                 pa.array(np.bincount(of, weights=logs, minlength=batch.num_rows))],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "score"])

    rare = rows.select("row", F.explode("rare").alias("hash")).join(scored, "hash").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, 1).otherwise(0)).alias("known"),
        F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"), F.sum("score").alias("rare_score"))
    rows = rows.select("row", "doc_id", "held_out", "n_tokens", "n_known", "logs", "codes").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double")
    def plus(a: str, b: str) -> Column:
        return F.col(a) + F.coalesce(b, F.lit(0))
    return rows.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "known").cast("long").alias("n_known"),
        F.lit(train).cast("long").alias("train_tokens"),
        (plus("logs", "rare_logs") - F.col("n_tokens") * F.log10(F.lit(float(train + distinct + 1)))).alias("base_score"),
        plus("score", "rare_score").alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; about one in seven, picked by a checksum of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, root, "documents"), held_out)
