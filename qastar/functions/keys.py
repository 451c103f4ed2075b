"""Surrogate keys and array helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from qastar.functions.text import normalize_key, split_literal


def surrogate_key(col: Column) -> Column:
    """A stable non-negative 64-bit key that depends only on the value.

    The first 15 hex digits of the MD5 digest (60 bits), read as an integer.
    Equal values share a key; a collision between different values has a
    probability of about n^2 / 2^61 for n values.
    """
    return F.conv(F.substring(F.md5(col.cast("string")), 1, 15), 16, 10).cast("long")


def parse_tag_list(tags: Column, sep: str = "|") -> Column:
    """Split a delimited tag list into normalised names, keeping their order.

    Empty pieces are dropped before trimming, so a blank piece survives as
    ``''``; repeats survive; a NULL list gives an empty array.
    """
    parts = split_literal(F.coalesce(tags, F.lit("")), sep)
    return F.transform(F.filter(parts, lambda t: t != F.lit("")), normalize_key)


def sorted_distinct(values: Column) -> Column:
    """Aggregate: the distinct non-NULL values in ascending order."""
    return F.sort_array(F.collect_set(values))
