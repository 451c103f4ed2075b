"""Words of many texts at once, as numpy arrays of hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Hashing takes some fifty bytes for each byte of text, so it goes through so many words at a time.
_WORDS_AT_ONCE = 1 << 15
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so sums of them behave like random numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    steps = np.full(max(n, 1), MULTIPLIER, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _word_hashes(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The hashes of words that stand end to end: each sums its bytes' codes, times a power for their place in the word."""
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(data)) - np.repeat(first, lengths)
    return mixed(np.add.reduceat(_BYTE_CODES[data] * _powers(int(lengths.max()))[place], first))


@dataclass(frozen=True)
class HashedWords:
    """Words of a list of texts, in order.

    ``data`` holds the bytes of all texts, a line feed after each;
    ``first_byte`` says where each text begins. Word i lies at
    ``data[start[i]:end[i]]``, belongs to text ``text_of[i]`` and has the
    64-bit hash ``hashes[i]``.
    """

    encoded: list[bytes]
    data: np.ndarray
    first_byte: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text_of: np.ndarray
    hashes: np.ndarray


def hash_words(texts: list[str | None], small_letters: bool = False) -> HashedWords:
    """Split ``texts`` at ASCII white space and hash every word; a null text has none.

    With ``small_letters``, A-Z are read as a-z; other letters keep their case.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    if small_letters:
        encoded = [t.lower() for t in encoded]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    first_byte = np.concatenate([[0], np.cumsum([len(t) + 1 for t in encoded])])[:-1]
    in_word = ~WHITE_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], in_word])))
    start, end = edges[::2], edges[1::2]
    text_of = np.searchsorted(first_byte, start, side="right") - 1
    hashes = np.zeros(len(start), dtype=np.uint64)
    for i in range(0, len(start), _WORDS_AT_ONCE):
        own = slice(i, i + _WORDS_AT_ONCE)
        span = slice(start[own][0], end[own][-1])
        hashes[own] = _word_hashes(data[span][in_word[span]], end[own] - start[own])
    return HashedWords(encoded, data, first_byte, start, end, text_of, hashes)


def shingles(found: HashedWords, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``size`` words; a shorter text is one run of all its words."""
    words, text_of = found.hashes, found.text_of
    runs = words.copy()
    for step in range(1, size):
        runs = runs[:-1] * MULTIPLIER + words[step:] if len(runs) > 1 else runs[:0]
    inside = text_of[: len(runs)] == text_of[len(words) - len(runs):] if len(runs) else np.zeros(0, bool)
    of, hashes = text_of[: len(runs)][inside], mixed(runs[inside])
    counts = np.bincount(text_of, minlength=len(found.encoded))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.cumsum(counts) - counts
        whole = [mixed(np.add.reduce(words[first[t]: first[t] + counts[t]]
                                     * _powers(int(counts[t])))[None])[0] for t in short]
        of = np.concatenate([of, short])
        hashes = np.concatenate([hashes, np.array(whole, dtype=np.uint64)])
    return of, hashes
