"""Column helpers for cleaning free text delivered by the raw Q&A tables.

Every helper maps a ``Column`` to a ``Column`` built only from Spark's built-in
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by ``trim``: the Unicode White_Space property (tabs,
# no-break and ideographic spaces included) plus the ASCII information
# separators that Python also treats as white space.
WHITESPACE_CLASS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"

_EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# An integer written as an optional sign and decimal digits.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def trim(col: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def blank_to_null(col: Column) -> Column:
    """Trim, then turn an empty result into NULL."""
    return F.nullif(trim(col), F.lit(""))


def normalize_key(col: Column) -> Column:
    """Join-safe form of a name: trimmed and lower-cased."""
    return F.lower(trim(col))


def is_integer_text(col: Column) -> Column:
    """True when the text is an optional sign and digits, padding allowed."""
    return trim(col).rlike(_INTEGER_TEXT)


def parse_long(col: Column) -> Column:
    """Parse integer text strictly; anything else, or a 64-bit overflow, is NULL.

    Typed integer columns pass through unchanged, so a source may deliver a
    measure either as text or as a number.
    """
    text = trim(col.cast("string"))
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("long"))


def last_token(col: Column, sep: str = ",") -> Column:
    """The last ``sep``-separated piece, trimmed; blank gives NULL.

    ``'Austin, TX'`` gives ``'TX'``; ``'Oslo,'`` gives NULL.
    """
    return blank_to_null(F.substring_index(col, sep, -1))


def canonical_url(url: Column, prefix: str, post_id: Column) -> Column:
    """Fill a NULL link from the post id; an empty link is kept as it is."""
    return F.coalesce(url, F.concat(F.lit(prefix), post_id.cast("string")))


# A well-formed tag name holds only these characters.
TAG_ILLEGAL_CHAR = r"[^a-z0-9+#.\-]"


def has_illegal_tag_chars(col: Column) -> Column:
    """True when a tag holds any character other than a-z, 0-9, + # . and -."""
    return col.rlike(TAG_ILLEGAL_CHAR)


def split_literal(col: Column, sep: str) -> Column:
    """Split on a literal separator (Spark's ``split`` takes a regex)."""
    return F.split(col, re.escape(sep))


def word_tokens(col: Column) -> Column:
    """The distinct maximal runs of Unicode letters and digits, lower-cased, as an array."""
    runs = F.filter(F.split(col, r"[^\p{L}\p{Nd}]+"), lambda t: t != F.lit(""))
    return F.array_distinct(F.transform(runs, F.lower))
