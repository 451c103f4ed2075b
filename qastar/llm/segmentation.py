"""Sampling distinct SentencePiece segmentations of a text without replacement.

The pieces that fit a text form a lattice. A path through it is a
segmentation, and its probability is the product of the chances of its steps.
Gumbel noise on the log probability of every path makes the k highest paths a
sample without replacement; they are found without listing the paths (top-down
A* sampling, Maddison et al., 2014; Kool et al., 2019). The noise of a whole
subtree's best path is drawn first and handed down: one path inherits it, and
each subtree that branches off gets a lower value. The highest subtree left is
opened next, k times in all.

Words are independent, so each distinct word gets one lattice, kept for the
texts that follow, and paths are drawn for all words at once. All randomness is a hash of
the row's key and the place in the text: a row gets the same samples in every
run and partition.
"""

from __future__ import annotations

import heapq
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from qastar.llm.inputs import read_table, text_session
from qastar.llm.words import MULTIPLIER, mixed

_SPACE = "▁"
_FIRST_BITS = 18
# Gumbel noise made from a fraction of 53 bits lies between -3.7 and 36.8.
_NOISE = 41.0
_FIRST_STEPS = 512
_MOST_EDGES = 6_000_000


def _uniform(*parts: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) that depend on whole numbers only."""
    state = np.zeros(1, dtype=np.uint64)
    for part in parts:
        state = mixed(state + np.asarray(part).astype(np.uint64) + MULTIPLIER)
    return _fraction(state)


def _fraction(state: np.ndarray) -> np.ndarray:
    return ((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class Pieces:
    """The pieces of a SentencePiece model, found by hash and length.

    A merge model ranks its pieces but gives them no probabilities, so a
    piece's weight falls with its rank as word frequencies do. A character
    without a piece is spelt in bytes.
    """

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        by_length: dict[int, list[tuple[int, int, float]]] = {}
        opened: dict[int, set[int]] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or _SPACE in piece[1:]:
                continue
            code = 0
            for n, c in enumerate(piece, 1):
                code = (code * int(MULTIPLIER) + ord(c)) % 2**64
                opened.setdefault(n, set()).add(code >> (64 - _FIRST_BITS))
            # Single characters stand last in a merge model, however common they are.
            rank = -model.get_score(i) if len(piece) > 1 else model.get_piece_size()
            by_length.setdefault(len(piece), []).append((code, i, -float(np.log(rank + 10))))
        self.tables = {}
        for length, rows in sorted(by_length.items()):
            rows.sort()
            self.tables[length] = (np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows]),
                                   np.array([r[2] for r in rows]))
        # For each length, the first bits of the codes that begin a piece: most runs that begin none are told by them.
        self.opened = {}
        for length, codes in opened.items():
            self.opened[length] = np.zeros(1 << _FIRST_BITS, dtype=bool)
            self.opened[length][list(codes)] = True
        self.byte_weight = -float(np.log(model.get_piece_size() + 10))


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    return Pieces(path)


class Lattice:
    """The lattices of the words met so far: edges leave a place, sorted by it, with their chances and where they lead.

    Most words of a text were met in an earlier one. Past ``_MOST_EDGES`` all
    are forgotten before the next texts, which bounds the memory.
    """

    def __init__(self, known: Pieces) -> None:
        self.known = known
        self.clear()

    def clear(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.first = self.piece = self.next = np.zeros(0, dtype=np.int32)
        self.start, self.ends = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=bool)
        self.log_p, self.cumulated = np.zeros(0), np.zeros(1)

    def numbered(self, words: Iterable[str]) -> np.ndarray:
        """The number of each of ``words``, which are given without the space before them."""
        if len(self.piece) > _MOST_EDGES:
            self.clear()
        before = len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64)
        if len(self.numbers) > before:
            self._add([_SPACE + w for w in islice(self.numbers, before, None)])
        return found

    def _add(self, words: list[str]) -> None:
        known = self.known
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        first = np.cumsum(lengths) - lengths
        left = np.repeat(first + lengths, lengths) - np.arange(len(chars))
        place, piece, weight, length = [], [], [], []
        at, code = np.arange(len(chars)), np.zeros(len(chars), dtype=np.uint64)
        spelt = np.ones(len(chars), dtype=bool)
        for n in range(1, max(known.tables) + 1):
            inside = left[at] >= n
            at = at[inside]
            code = code[inside] * MULTIPLIER + chars[at + (n - 1)]
            open_ = known.opened[n][code >> np.uint64(64 - _FIRST_BITS)]
            at, code = at[open_], code[open_]
            if n not in known.tables:
                continue
            codes, ids, weights = known.tables[n]
            found = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            hit = codes[found] == code
            place.append(at[hit]); piece.append(ids[found[hit]]); weight.append(weights[found[hit]])
            length.append(np.full(int(hit.sum()), n))
            if n == 1:
                spelt[at[hit]] = False
        rest = np.flatnonzero(spelt)
        # Minus the code point stands for its bytes.
        place.append(rest); piece.append(-chars[rest].astype(np.int64)); length.append(np.ones(len(rest), np.int64))
        n_bytes = 1 + (chars[rest] > 0x7F) + (chars[rest] > 0x7FF) + (chars[rest] > 0xFFFF)
        weight.append(n_bytes * known.byte_weight)
        place, piece, weight, length = (np.concatenate(x) for x in (place, piece, weight, length))
        order = np.argsort(place, kind="stable")
        place, piece, weight, length = place[order], piece[order], weight[order], length[order]
        start = np.cumsum(np.bincount(place, minlength=len(chars)))
        ends, after = length == left[place], place + length

        # Total weight of all ways to the word's end, from its last character backwards.
        total = np.zeros(len(chars) + 1)
        by_left = np.argsort(left[place], kind="stable")
        bounds = np.searchsorted(left[place][by_left], np.arange(1, int(left.max(initial=0)) + 2))
        for a, b in zip(bounds, bounds[1:]):
            edges = by_left[a:b]
            value = weight[edges] + np.where(ends[edges], 0.0, total[after[edges]])
            new = np.flatnonzero(np.diff(place[edges], prepend=-1))
            top = np.maximum.reduceat(value, new)
            summed = np.add.reduceat(np.exp(value - np.repeat(top, np.diff(new, append=len(edges)))), new)
            total[place[edges][new]] = top + np.log(summed)
        log_p = np.minimum(weight + np.where(ends, 0.0, total[after]) - total[place], 0.0)

        n_places, n_edges = len(self.start) - 1, len(self.piece)
        for name, new in (("first", first + n_places), ("next", after + n_places), ("piece", piece),
                          ("start", start + n_edges), ("ends", ends), ("log_p", log_p),
                          ("cumulated", np.cumsum(np.exp(log_p)) + self.cumulated[-1])):
            old = getattr(self, name)
            setattr(self, name, np.concatenate([old, new.astype(old.dtype)]))

    def others(self, edge: int, taken: frozenset) -> list[int]:
        """Edges out of the same place as ``edge``, without those ``taken``."""
        place = np.searchsorted(self.start, edge, side="right") - 1
        return [e for e in range(self.start[place], self.start[place + 1]) if e not in taken]

    def step(self, at: np.ndarray, u: np.ndarray) -> np.ndarray:
        """An edge out of each place, drawn by the edges' chances."""
        low, high = self.start[at], self.start[at + 1]
        goal = self.cumulated[low] + u * (self.cumulated[high] - self.cumulated[low])
        # A place's longest piece stands last and is the likeliest, so few places need a second look.
        edge = high - 1
        wrong = np.flatnonzero((self.cumulated[edge] > goal) & (edge > low))
        while len(wrong):
            edge[wrong] -= 1
            now = edge[wrong]
            wrong = wrong[(self.cumulated[now] > goal[wrong]) & (now > low[wrong])]
        return edge

    def paths(self, words: np.ndarray, seeds: np.ndarray, draw: int) -> tuple[np.ndarray, np.ndarray]:
        """(edges, first): a path for each word end to end, and where each begins; one more entry ends the last."""
        steps, active, at, n = [], np.arange(len(words)), self.first[words], np.zeros(len(words), np.int64)
        while len(active):
            turn = np.uint64(((draw << 32) + len(steps) + 1) * int(MULTIPLIER) % 2**64)
            edges = self.step(at, _fraction(mixed(seeds[active] + turn)))
            steps.append((active, edges))
            n[active] += 1
            going = ~self.ends[edges]
            active, at = active[going], self.next[edges[going]]
        first = np.concatenate([[0], np.cumsum(n)])
        out = np.zeros(first[-1], dtype=np.int64)
        for i, (own, edges) in enumerate(steps):
            out[first[own] + i] = edges
        return out, first


@dataclass(frozen=True)
class Sample:
    """A segmentation: piece ids, log probability, its noisy value, and the chance that it was sampled at all."""

    ids: np.ndarray
    log_p: float
    value: float
    inclusion: float


def _below(log_mass: np.ndarray, bound: float, u: np.ndarray) -> np.ndarray:
    """Gumbel values at ``log_mass``, given that they lie below ``bound``."""
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        value = -np.logaddexp(-bound, np.log(-np.log(u)) - log_mass)
    return np.where(np.isneginf(log_mass), -np.inf, value)


def _masses(log_p: np.ndarray, before: float, first_left: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(ahead, mass): for each step of a path, the log mass before it and that of the subtree that leaves the path there.

    Noise lies within ``_NOISE``, so steps are left out once no subtree from
    there on can pass the ``n`` largest before it.
    """
    for near in (_FIRST_STEPS, len(log_p)):
        steps = log_p[:near]
        ahead = before + np.cumsum(steps) - steps
        left = -np.expm1(steps)
        left[0] = first_left
        left[left < 1e-15] = 0.0
        with np.errstate(divide="ignore"):
            mass = ahead + np.log(left)
        if near >= len(log_p) or ahead[-1] + _NOISE < np.partition(mass, -n)[-n]:
            break
    return ahead, mass


def sample_segmentations(texts: list[str | None], keys: list[int], known: Pieces, k: int = 2,
                         lattice: Lattice | None = None) -> list[list[Sample]]:
    """Up to ``k`` distinct segmentations of each text, the highest noisy value first.

    A ``lattice`` passed from call to call spares words that come again.

    A text with fewer segmentations gives them all. A null or empty text has
    one, without pieces.
    """
    split = [(t.replace(_SPACE, " ") if _SPACE in t else t).split(" ") if t else [] for t in texts]
    lattice = lattice or Lattice(known)
    words = lattice.numbered(chain.from_iterable(split))
    counts = np.array([len(own) for own in split], dtype=np.int64)
    begin = np.concatenate([[0], np.cumsum(counts)])
    row_seeds = mixed(np.array(keys, dtype=np.int64).view(np.uint64) + np.uint64(1))
    seeds = mixed(np.repeat(row_seeds, counts) + (np.arange(len(words)) - np.repeat(begin[:-1], counts)).astype(np.uint64))
    drawn = [lattice.paths(words, seeds, draw) for draw in range(k)]

    best = -np.log(-np.log(_uniform(row_seeds, 1 << 32)))

    out = []
    for row, seed in enumerate(row_seeds):
        a, b = begin[row], begin[row + 1]
        if a == b:
            out.append([Sample(np.zeros(0, np.int64), 0.0, 0.0, 1.0)])
            continue
        value = float(best[row])
        # Subtrees still closed: value, number, path to branch from, step, edges already taken there, log mass before it.
        closed: list[tuple] = [(-value, 0, np.zeros(0, np.int64), 0, frozenset(), 0.0)]
        found = []
        while closed and len(found) < k:
            minus, _, old, step, taken, before = heapq.heappop(closed)
            edges, first = drawn[len(found)]
            if not len(old):
                path = edges[first[a]: first[b]]
            else:
                path = _branch(lattice, old, step, taken, edges, first, a, b, int(seed) + len(found))
            log_p = lattice.log_p[path[step:]]
            total = before + float(log_p.sum())
            here = taken | {int(path[step])}
            others = lattice.others(path[step], here)
            first_left = float(np.exp(lattice.log_p[others]).sum()) if others else 0.0
            ahead, mass = _masses(log_p, before, first_left, k + 1)
            values = _below(mass, -minus, _uniform(seed, (3 << 32) + len(found), np.arange(len(mass))))
            for i in np.argpartition(-values, k)[: k + 1] if len(values) > k + 1 else range(len(values)):
                if np.isfinite(values[i]):
                    taken_here = here if i == 0 else frozenset({int(path[step + i])})
                    heapq.heappush(closed, (-values[i], len(found) * len(edges) + int(i) + 1, path, step + int(i),
                                            frozenset(taken_here), float(ahead[i])))
            found.append((path, total, -minus))
        # A path is in the sample if its noise passes the best value left outside.
        threshold = -closed[0][0] if closed else -np.inf
        out.append([Sample(_ids(lattice.piece[path], known), log_p, v, float(-np.expm1(-np.exp(min(log_p - threshold, 50.0)))))
                    for path, log_p, v in found])
    return out


def _branch(lattice: Lattice, old: np.ndarray, step: int, taken: frozenset, edges: np.ndarray, first: np.ndarray,
            a: int, b: int, seed: int) -> np.ndarray:
    """``old`` up to ``step``, another edge there than those ``taken``, and freshly drawn steps from then on."""
    others = lattice.others(old[step], taken)
    chances = np.exp(lattice.log_p[others])
    def draws(block: int) -> np.ndarray:
        return _uniform(np.uint64(seed % 2**64), (2 << 32) + block, np.arange(16))
    u = draws(0)
    word = [others[min(int(np.searchsorted(np.cumsum(chances), u[0] * chances.sum())), len(others) - 1)]]
    while not lattice.ends[word[-1]]:
        turn = len(word) % 16
        u = u if turn else draws(len(word))
        word.append(int(lattice.step(lattice.next[word[-1:]], u[turn: turn + 1])[0]))
    done = int(lattice.ends[old[:step]].sum()) + 1
    return np.concatenate([old[:step], word, edges[first[a + done]: first[b]]])


def _ids(found: np.ndarray, known: Pieces) -> np.ndarray:
    """Piece ids, with characters that have no piece spelt in bytes."""
    at = np.flatnonzero(found < 0)
    if not len(at):
        return found
    spelt = [known.bytes[list(chr(-p).encode("utf-8", "surrogatepass"))] for p in found[at].tolist()]
    out = found.copy()
    out[at] = [ids[0] for ids in spelt]
    more = [len(ids) - 1 for ids in spelt]
    return np.insert(out, np.repeat(at + 1, more), np.concatenate([ids[1:] for ids in spelt])) if any(more) else out


def segment(docs: DataFrame, model_path: str, k: int = 2) -> DataFrame:
    """(doc_id, sample, ids, log_prob, value, inclusion): up to ``k`` distinct segmentations of each text.

    The doc_id seeds the row, so rows that repeat it with the same text get
    the same samples; rows without one share a seed. ``model_path`` must be
    readable on every executor. Other columns are not read.
    """
    text_session(docs.sparkSession)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(model_path)
        lattice = Lattice(known)
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            samples = sample_segmentations(batch.column("text").to_pylist(), [key or 0 for key in keys], known, k, lattice)
            rows = [(key, i, s) for key, own in zip(keys, samples) for i, s in enumerate(own, 1)]
            ends = np.cumsum([0, *(len(s.ids) for _, _, s in rows)])
            ids = np.concatenate([s.ids for _, _, s in rows]) if rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))),
                 *(pa.array([getattr(s, name) for _, _, s in rows], pa.float64()) for name in ("log_p", "value", "inclusion"))],
                names=["doc_id", "sample", "ids", "log_prob", "value", "inclusion"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        draw, "doc_id long, sample int, ids array<int>, log_prob double, value double, inclusion double")


@lru_cache(maxsize=1)
def _processor(model_path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def decode(ids: list[int], model_path: str) -> str:
    """The text of piece ids."""
    return _processor(model_path).decode([int(i) for i in ids])


def decoded(ids: Column, model_path: str) -> Column:
    """The text of each row's piece ids, an array<int>; null for a null array, empty for an empty one."""
    @F.arrow_udf(StringType())
    def texts(batch: pa.Array) -> pa.Array:
        return pa.array([None if own is None else decode(own, model_path) for own in batch.to_pylist()], pa.string())

    return texts(ids)


def document_segmentations(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Two distinct segmentations of every document; piece ids are given as their number and CRC-32.

    The model defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    from qastar.llm.packing import ids_crc32

    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = segment(read_table(spark, root, "documents"), path)
    return found.select("doc_id", "sample", F.size("ids").alias("n_pieces"), ids_crc32(F.col("ids")).alias("ids_crc32"),
                        "log_prob", "value", "inclusion")
