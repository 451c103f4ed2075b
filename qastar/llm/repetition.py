"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines.

Texts are measured a batch at a time in numpy. The words of all texts in the
batch are hashed into one array; hashes of n-word windows roll up from n - 1
words to n, so every window length costs one multiplication and one sort. A
window counts as repeated if it occurs twice or more in its own text. No
shuffle takes place: each text is judged on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from qastar.llm.inputs import read_table
from qastar.llm.words import MULTIPLIER, hash_words, mixed

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class RepetitionLimits:
    """Largest share of a text's word characters that may lie inside repeated parts.

    ``windows`` maps a window length in words to the share allowed inside
    windows of that length that occur at least twice. ``lines`` is the share
    allowed in lines that repeat an earlier line of the text. Tables and markup
    left in a text show in ``symbols_per_word``.
    """

    windows: tuple[tuple[int, float], ...] = ((5, 0.40), (7, 0.38), (10, 0.36))
    lines: float = 0.30
    symbols_per_word: float = 0.25
    min_words: int = 50
    max_repeat_words_percent: int = 50


MEASURES = StructType([
    StructField("n_words", LongType()),
    StructField("word_chars", LongType()),
    StructField("n_symbols", LongType()),
    StructField("n_dup_lines", LongType()),
    StructField("n_repeat_words", LongType()),
    StructField("base_failed", BooleanType()),
    StructField("kept", BooleanType()),
    StructField("repeated_window_share", DoubleType()),
    StructField("repeated_line_share", DoubleType()),
])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the values that occur more than once in ``keys``."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def _line_repeats(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the word characters in them."""
    seen: set[bytes] = set()
    lines = chars = 0
    for line in text.split(b"\n"):
        if line in seen:
            lines += 1
            chars += len(b"".join(line.split()).decode("utf-8", "replace"))
        elif line.strip():
            seen.add(line)
    return lines, chars


def measure(texts: list[str | None], limits: RepetitionLimits) -> dict[str, np.ndarray]:
    """The columns of ``MEASURES`` for ``texts``; a null text has no words."""
    found = hash_words(texts)
    n_texts, data, text_of, words = len(texts), found.data, found.text_of, found.hashes
    code_points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = code_points[found.end] - code_points[found.start]

    def per_text(of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(of, weights=weights, minlength=n_texts).astype(np.int64)

    n_words, word_chars = per_text(text_of), per_text(text_of, chars)
    symbols = np.flatnonzero(SYMBOLS[data])
    n_symbols = per_text(np.searchsorted(found.first_byte, symbols, side="right") - 1)

    salt = mixed(text_of.astype(np.uint64) + np.uint64(1))

    def covered(window: np.ndarray, n: int) -> np.ndarray:
        """Marks the words that lie in an n-word window found twice or more in its text."""
        inside = text_of[: len(window)] == text_of[n - 1:]
        at = np.flatnonzero(inside)
        at = at[_repeated(window[at] ^ salt[at])]
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(steps, at, 1)
        np.add.at(steps, at + n, -1)
        return np.cumsum(steps)[:-1] > 0

    n_repeat_words = np.zeros(n_texts, dtype=np.int64)
    share = np.zeros(n_texts)
    too_much = np.zeros(n_texts, dtype=bool)
    allowed = dict(limits.windows)
    rolling = words
    for n in range(2, max([3, *allowed]) + 1):
        if len(words) < n:
            break
        rolling = rolling[:-1] * MULTIPLIER + words[n - 1:]
        if n == 3:
            n_repeat_words = per_text(text_of, covered(rolling, 3))
        if n in allowed:
            part = per_text(text_of, chars * covered(rolling, n)) / np.maximum(word_chars, 1)
            share = np.maximum(share, part)
            too_much |= part > allowed[n]

    repeats = np.array([_line_repeats(t) for t in found.encoded], dtype=np.int64).reshape(-1, 2)
    line_share = repeats[:, 1] / np.maximum(word_chars, 1)
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_words_percent * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": n_symbols,
        "n_dup_lines": repeats[:, 0], "n_repeat_words": n_repeat_words, "base_failed": base_failed,
        "kept": ~(base_failed | too_much | (line_share > limits.lines)
                  | (n_symbols > limits.symbols_per_word * n_words)),
        "repeated_window_share": share, "repeated_line_share": line_share,
    }


def repetition(text: Column, limits: RepetitionLimits = RepetitionLimits()) -> Column:
    """A struct of ``MEASURES`` for a text column.

    A null or empty text has no words and fails. Rows are judged one by one,
    so repeated rows get equal results.
    """
    @F.arrow_udf(MEASURES)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = measure(batch.to_pylist(), limits)
            yield pa.StructArray.from_arrays(
                [pa.array(columns[f.name]) for f in MEASURES], names=MEASURES.names)

    return measured(text)


def repetition_report(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """``doc_id`` and the measures of each text; other columns of ``docs`` are not read."""
    return docs.select("doc_id", repetition(F.col("text"), limits).alias("__m")).select("doc_id", "__m.*")


def drop_repetitive(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes the rules."""
    return docs.where(repetition(F.col("text"), limits)["kept"])


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return repetition_report(read_table(spark, root, "documents"))
