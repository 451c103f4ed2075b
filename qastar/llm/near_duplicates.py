"""Near-duplicate documents by weighted minwise hashing of their word shingles.

A document is the multiset of its five-word shingles. Its signature comes
from Poisson processes (BagMinHash, O. Ertl, 2018): every shingle owns a
random process of points in time over the axis of weights, the same in every
document. The weight axis is cut at 0, 1, 2, 4, 8, ...; a shingle seen c
times contributes the points below c. Each point falls into one register,
which keeps its earliest point. Two documents agree on a register with
probability equal to their weighted Jaccard similarity, and a point later
than all registers of a document ends a process early.

Registers are joined in bands. Documents that share a band are candidates.
The share of all registers on which two candidates agree tells those that met
by chance, and the overlap of the others' shingle multisets decides. A band shared by many
documents is not expanded into all pairs: its members are compared with the
most central of them. If they are still in several classes, a small band lets
members of different classes meet; a crowded one is split by further registers,
again and again, until its parts are small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from qastar.llm.inputs import read_table, text_session
from qastar.llm.tables import copied_if_short, stored
from qastar.llm.words import hash_words, mixed, shingles
from qastar.operators.graph import connected_components


# Members of different classes meet in a band if no more than this many are outside its largest class, so
# each member meets a bounded number of others. Any other band is split, in _WAYS ways, by _FURTHER registers.
_CROWD = 32
_WAYS = 12
_FURTHER = 8


@dataclass(frozen=True)
class NearDuplicateOptions:
    """``bands`` of ``rows`` registers find candidates; pairs of ``similarity`` or more are duplicates.

    With the defaults a pair at the threshold shares a band with probability
    1 - (1 - 0.8^8)^36 = 0.999. It stays together when a crowded band is split
    with probability 1 - (1 - 0.8^8)^12 = 0.89, and shares six bands on average.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 36
    rows: int = 8

    @property
    def least_agreement(self) -> float:
        """Four standard deviations below the agreement of a pair at the threshold; 1 in 30,000 such pairs has less."""
        return self.similarity - 4 * math.sqrt(self.similarity * (1 - self.similarity) / (self.bands * self.rows))


def _uniform(state: np.ndarray) -> np.ndarray:
    return ((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(texts: list[str | None], options: NearDuplicateOptions) -> tuple[np.ndarray, np.ndarray]:
    """(registers, number of shingles) of each text; registers of an empty text are infinite."""
    size = options.bands * options.rows
    of, hashes = shingles(hash_words([t and t.lower() for t in texts]), options.shingle_words)
    salt = mixed(of.astype(np.uint64) + np.uint64(1))
    _, first, counts = np.unique(hashes ^ salt, return_index=True, return_counts=True)
    of, hashes = of[first], hashes[first]
    registers = np.full((len(texts), size), np.inf)
    totals = np.bincount(of, weights=counts, minlength=len(texts)).astype(np.int64)

    # One process for each part of the weight axis, (0, 1], (1, 2], (2, 4] ..., that a shingle reaches.
    parts = np.ceil(np.log2(counts)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(of)), parts)
    part = np.arange(len(item)) - np.repeat(np.cumsum(parts) - parts, parts)
    low = np.where(part > 0, 2.0 ** (part - 1), 0.0)
    width = np.where(part > 0, low, 1.0)
    reach = counts[item].astype(np.float64)
    text, time = of[item], np.zeros(len(item))
    state = mixed(hashes[item] + part.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    while len(text):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_uniform(state)) / width
        place = mixed(state ^ np.uint64(0xA0761D6478BD642F))
        height = mixed(state ^ np.uint64(0xE7037ED1A0B428DB))
        below = low + width * _uniform(height) <= reach
        np.minimum.at(registers, (text[below], (place[below] % np.uint64(size)).astype(np.int64)), time[below])
        going = time < registers.max(axis=1)[text]
        text, time, state = text[going], time[going], state[going]
        low, width, reach = low[going], width[going], reach[going]
    return registers, totals


def _band_keys(registers: np.ndarray, options: NearDuplicateOptions) -> np.ndarray:
    bits = registers.view(np.uint64).reshape(len(registers), options.bands, options.rows)
    keys = np.tile(np.arange(1, options.bands + 1, dtype=np.uint64), (len(registers), 1))
    for row in range(options.rows):
        keys = mixed(keys + bits[:, :, row])
    return keys.view(np.int64)


def _signed(docs: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    """doc_id, copy (equal for equal texts), a byte of each register and the keys of the bands.

    Texts without a word are left out.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers, totals = signatures(batch.column("text").to_pylist(), options)
            keys = _band_keys(registers, options)[totals > 0]
            marks = mixed(registers.view(np.uint64)[totals > 0]).astype(np.uint8)
            kept = pa.array(totals > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").filter(kept), batch.column("copy").filter(kept),
                 pa.array([m.tobytes() for m in marks], pa.binary()),
                 pa.ListArray.from_arrays(
                     pa.array(np.arange(len(keys) + 1) * options.bands, pa.int32()), pa.array(keys.ravel()))],
                names=["doc_id", "copy", "marks", "bands"])

    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.md5("text").alias("copy"), "text")
    return texts.mapInArrow(sign, "doc_id long, copy string, marks binary, bands array<long>")


def _bags(docs: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    """doc_id and its shingles as sorted 32-bit codes; the second, third ... copy of a shingle has its own code."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.lower() for t in batch.column("text").to_pylist()]
            of, hashes = shingles(hash_words(texts), options.shingle_words)
            order = np.lexsort((hashes, of))
            of, hashes = of[order], hashes[order]
            new = np.ones(len(of), dtype=bool)
            new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
            at = np.arange(len(of))
            copy = at - np.maximum.accumulate(np.where(new, at, 0))
            codes = (mixed(hashes + copy.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
            ends = np.cumsum(np.bincount(of, minlength=len(texts)))[:-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([np.unique(c).tobytes() for c in np.split(codes, ends)])],
                names=["doc_id", "bag"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pack, "doc_id long, bag binary")


@F.arrow_udf(DoubleType())
def _overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of two packed bags."""
    out = []
    for a, b in zip(left, right):
        a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in (a, b))
        both = np.intersect1d(a, b, assume_unique=True).size
        out.append(both / max(1, len(a) + len(b) - both))
    return pa.array(out, pa.float64())


@F.arrow_udf(DoubleType())
def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """The share of equal bytes in two signatures of the same length."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint8).reshape(len(x), -1) if len(x) else np.zeros((0, 1))
            for x in (left, right))
    return pa.array((a == b).mean(axis=1), pa.float64())


def _alike(pairs: DataFrame, marks: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    """The ``pairs`` (src, dst) that did not meet by chance, going by their signatures (node, marks)."""
    left = marks.select(F.col("node").alias("src"), F.col("marks").alias("a"))
    right = marks.select(F.col("node").alias("dst"), F.col("marks").alias("b"))
    return pairs.join(left, "src").join(right, "dst").where(
        _agreement("a", "b") >= options.least_agreement).select("src", "dst").distinct()


def _verified(spark: SparkSession, docs: DataFrame, pairs: DataFrame, options: NearDuplicateOptions) -> DataFrame:
    """The ``pairs`` (src, dst) whose shingle multisets overlap enough."""
    ids = stored(spark, pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct(), "pair-ids")
    # A repeated doc_id stands for one document; its smallest bag is compared.
    bags = stored(spark, _bags(
        docs.where("text is not null").join(copied_if_short(ids, 16), "doc_id", "left_semi"), options), "bags")
    bags = bags.groupBy("doc_id").agg(F.min("bag").alias("bag")) if _repeats(bags) else bags
    left = bags.select(F.col("doc_id").alias("src"), F.col("bag").alias("a"))
    right = bags.select(F.col("doc_id").alias("dst"), F.col("bag").alias("b"))
    return pairs.join(left, "src").join(right, "dst").where(
        _overlap("a", "b") >= options.similarity).select("src", "dst")


def _repeats(table: DataFrame) -> bool:
    return table.groupBy("doc_id").count().where("count > 1").limit(1).count() > 0


def _mixed(members: DataFrame, labels: DataFrame, crowd: int | None) -> DataFrame:
    """Members of bands that hold several classes: (band, node, component, in_largest, crowded, leader, led).

    ``in_largest`` tells the members of the band's largest class, ``leader``
    is one member of the band and ``led`` its class. A band is crowded with more
    than ``crowd`` members outside its largest class.
    """
    held = members.join(labels, "node")
    anyone = F.min(F.struct(F.xxhash64("band", "node").alias("order"), "node", "component"))
    classes = held.groupBy("band", "component").agg(F.count("*").alias("n"), anyone.alias("leader"))
    bands = classes.groupBy("band").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest"), F.min("leader").alias("leader"),
        F.count("*").alias("classes")).where("classes > 1")
    return held.join(bands, "band").select(
        "band", "node", "component", (F.col("component") == F.col("largest.component")).alias("in_largest"),
        (F.lit(crowd is not None) & (F.col("n") - F.col("largest.n") > (crowd or 0))).alias("crowded"),
        F.col("leader.node").alias("leader"), F.col("leader.component").alias("led"))


def _meetings(mixed: DataFrame) -> DataFrame:
    """(src, dst): all pairs of different classes in a band; in a crowded one each member with the leader."""
    small = mixed.where("not crowded")
    other = small.where("not in_largest").select("band", F.col("node").alias("dst"), F.col("component").alias("other"))
    met = small.join(other, "band").where("component != other and (in_largest or node > dst)").select("node", "dst")
    led = mixed.where("crowded and component != led").select("node", F.col("leader").alias("dst"))
    return met.union(led).select(F.greatest("node", "dst").alias("src"), F.least("node", "dst").alias("dst")).distinct()


def _parts(mixed: DataFrame, marks: DataFrame, size: int, level: int) -> DataFrame:
    """(node, band): the parts that members of crowded bands fall into by further registers, ``_WAYS`` for each band."""
    crowded = mixed.where("crowded").groupBy("node").agg(F.collect_list("band").alias("bands"))
    ways = F.explode(F.array(*map(F.lit, range(_WAYS)))).alias("way")
    each = crowded.join(marks, "node").select("node", "marks", F.explode("bands").alias("band")).select("*", ways)
    at = F.pmod(F.xxhash64("band", "way", F.lit(level)), F.lit(max(1, size - _FURTHER))).cast("int") + 1
    return each.select("node", F.xxhash64("band", "way", F.substring("marks", at, F.lit(_FURTHER))).alias("band"))


def near_duplicate_classes(docs: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()) -> DataFrame:
    """(doc_id, class_id, class_size): near-duplicate documents share a class, named by its smallest doc_id.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are
    not read. Case is ignored. A text without a word is alone in its class.
    Rows without a doc_id are left out, and rows that repeat a doc_id count
    as one document.
    """
    spark = text_session(docs.sparkSession)
    signed = stored(spark, _signed(docs, options), "signatures")
    copies = stored(spark, signed.groupBy("copy").agg(
        F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"),
        F.min_by("marks", "doc_id").alias("marks")), "distinct-texts")
    members = copies.select("node", F.explode("bands").alias("band")).distinct()
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(spark, members.join(shared, "band"), "shared-bands")
    # Copies made from one text agree with it more than with each other, so it shares the most bands.
    # Members are ranked by that, and meet the first of their bands before any other.
    central = members.groupBy("node").agg(F.struct((-F.sum("n")).alias("order"), "node").alias("rank"))
    members = stored(spark, members.select("node", "band").join(central, "node"), "ranked-bands")
    first = members.groupBy("band").agg(F.min("rank").alias("first"))
    pairs = members.join(first, "band").where("rank > first").groupBy(F.col("node").alias("src")).agg(
        F.min("first").alias("first")).select("src", F.col("first.node").alias("dst"))
    marks = copies.select("node", "marks")
    pairs = stored(spark, _alike(pairs, marks, options), "pairs")
    links = stored(spark, _verified(spark, docs, pairs, options), "links")
    nodes, level, members = copies.select("node"), 0, members.select("node", "band")
    size = options.bands * options.rows
    while True:
        labels = stored(spark, connected_components(nodes, links), "labels")
        mixed = stored(spark, _mixed(members, labels, _CROWD if level * _FURTHER < size else None), "mixed-bands")
        fresh = stored(spark, _alike(_meetings(mixed), marks, options), "pairs")
        if not fresh.isEmpty():
            links = stored(spark, links.unionByName(_verified(spark, docs, fresh, options)), "links")
        if mixed.where("crowded").isEmpty():
            break
        members = stored(spark, _parts(mixed, marks, size, level), "parts")
        level += 1
    labels = stored(spark, connected_components(nodes, links), "labels")

    classes = signed.select("doc_id", "copy").join(
        copies.select("copy", "node"), "copy").join(labels, "node").groupBy("doc_id").agg(
        F.min("component").alias("class_id"))
    everyone = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    classes = everyone.join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return classes.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()) -> DataFrame:
    """``docs``, all columns unchanged, with one document of each near-duplicate class, the smallest doc_id.

    Rows without a doc_id stay.
    """
    classes = near_duplicate_classes(docs, options)
    surplus = stored(docs.sparkSession, classes.where("doc_id != class_id").select("doc_id"), "surplus")
    return docs.join(copied_if_short(surplus, 16), "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
