"""Column-level helpers: text cleaning, safe parsing, calendar keys, tags."""

from qastar.functions.dates import (
    calendar_key,
    date_key,
    day_of_week,
    days_between,
    hours_between,
    is_timestamp_text,
    month_start,
    parse_timestamp,
    utc_date,
)
from qastar.functions.keys import parse_tag_list, sorted_distinct, surrogate_key
from qastar.functions.text import (
    blank_to_null,
    canonical_url,
    has_illegal_tag_chars,
    is_integer_text,
    last_token,
    normalize_key,
    parse_long,
    split_literal,
    trim,
    word_tokens,
)

__all__ = [
    "blank_to_null",
    "calendar_key",
    "canonical_url",
    "date_key",
    "day_of_week",
    "days_between",
    "has_illegal_tag_chars",
    "hours_between",
    "is_integer_text",
    "is_timestamp_text",
    "last_token",
    "month_start",
    "normalize_key",
    "parse_long",
    "parse_tag_list",
    "parse_timestamp",
    "sorted_distinct",
    "split_literal",
    "surrogate_key",
    "trim",
    "utc_date",
    "word_tokens",
]
