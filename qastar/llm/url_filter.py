"""Allowing and blocking web addresses by rules and by lists of any length.

A few rules name a host, with all its subdomains, and the beginning of a path;
the longest rule that fits an address decides. Every other address is looked
up in a list of blocked addresses, such as published lists of spam sites.

Both sides are first brought to one canonical form. The list then becomes a
blocked Bloom filter: each entry sets four bits, one in each of four 64-bit
words of a single block, so a look-up reads one row. The filter has a fixed
largest size and is copied to every executor. Addresses that it rules out
are done; the others are joined with the list itself, which removes the
false positives. Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.llm.inputs import read_table, text_session
from qastar.llm.tables import BROADCAST_BYTES, stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORDS = range(4)

# Query parameters that say where a visitor came from, not what the page shows.
TRACKING = r"utm_[^=]*|gclid|fbclid|ref"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


# The rules of ``page_verdicts``.
PAGE_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


@dataclass(frozen=True)
class BloomOptions:
    """``bits_per_entry`` sets the share of false positives, about 1 in 200 at 16 bits.

    The filter never has more than ``max_blocks`` blocks of 256 bits. A list too
    long for that passes more false positives to the exact join, never fewer hits.
    """

    bits_per_entry: int = 16
    max_blocks: int = 1 << 19


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands after the host up to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host, path and query in a form that equal pages share; null without a host.

    The scheme, a leading ``www.``, the standard ports, closing slashes,
    tracking parameters and the fragment go, and parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(url_path(url), "/+$", "")
    query = F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)")))
    return F.when(host != "", F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&")))
                                       .otherwise("")))


def _bits(url: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The block of an address and its bit in each of the block's words."""
    code = F.xxhash64(url)
    one = F.lit(1).cast("long")
    bit = [F.shiftrightunsigned(code, 40 + 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in _WORDS]
    return code.bitwiseAND(F.lit(blocks - 1)), [F.call_function("shiftleft", one, b) for b in bit]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """(block, w0 .. w3): a blocked Bloom filter of the column ``listed_url``; ``blocks`` is a power of two."""
    block, bits = _bits(F.col("listed_url"), blocks)
    return listed.select(block.alias("block"), *[b.alias(f"w{i}") for i, b in enumerate(bits)]).groupBy("block").agg(
        *[F.bit_or(f"w{i}").alias(f"w{i}") for i in _WORDS])


def url_verdicts(
    pages: DataFrame, listed: DataFrame, rules: Sequence[UrlRule] = (), options: BloomOptions = BloomOptions(),
) -> DataFrame:
    """(page_id, host, path, rule, verdict, canonical_url, is_listed) of every row of ``pages``.

    ``pages`` has ``page_id`` and ``url``, ``listed`` has ``url``; other columns
    are not read. ``rule`` is the longest rule that fits (of two equally long,
    the one with the longer host), else null; without one, listed addresses
    are blocked and all others allowed. ``is_listed`` is looked up for every
    address, also where a rule decides. An address that is null or has no
    ``://`` has an empty host and path and is never listed. Repeated rows stay.
    """
    spark = text_session(pages.sparkSession)
    listed = stored(spark, listed.select(canonical_url(F.col("url")).alias("listed_url")).where(
        F.col("listed_url").isNotNull()).distinct(), "listed-urls")
    n, size = listed.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("listed_url") + 32), F.lit(0))).first()
    blocks = min(options.max_blocks, 1 << max(0, math.ceil(math.log2(max(1, n * options.bits_per_entry / 256)))))

    url, host, path = F.col("url"), F.col("host"), F.col("path")
    best = sorted(rules, key=lambda r: (len(r.name), len(r.host)), reverse=True)
    none = F.lit(None).cast("string")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                          canonical_url(url).alias("canonical_url"))
    judged = judged.select(
        "*", F.coalesce(none, *[F.when(r.fits(host, path), r.name) for r in best]).alias("rule"),
        F.coalesce(none, *[F.when(r.fits(host, path), r.verdict) for r in best]).alias("ruled"))

    block, bits = _bits(F.col("canonical_url"), blocks)
    judged = judged.withColumn("block", block).join(F.broadcast(bloom_filter(listed, blocks)), "block", "left")
    possible = F.col("canonical_url").isNotNull() & F.col("w0").isNotNull()
    for i, bit in enumerate(bits):
        possible &= F.col(f"w{i}").bitwiseAND(bit) != 0
    judged = judged.withColumn("possible", F.coalesce(possible, F.lit(False)))

    exact = F.broadcast(listed) if size <= BROADCAST_BYTES else listed
    suspects = judged.where("possible").join(exact, F.col("canonical_url") == F.col("listed_url"), "left").withColumn(
        "is_listed", F.col("listed_url").isNotNull())
    columns = ["page_id", "host", "path", "rule",
               F.coalesce("ruled", F.when(F.col("is_listed"), "block").otherwise("allow")).alias("verdict"),
               "canonical_url", "is_listed"]
    return suspects.select(columns).unionByName(judged.where("not possible").withColumn("is_listed", F.lit(False)).select(columns))


def page_verdicts(spark: SparkSession, root: str, listed: DataFrame) -> DataFrame:
    """Whether each page under ``root`` may be used, by ``PAGE_RULES`` and the blocked addresses ``listed``."""
    return url_verdicts(read_table(spark, root, "pages"), listed, PAGE_RULES)
