"""Build options shared by every model."""

from __future__ import annotations

import dataclasses
import datetime as dt

# The raw tables are a snapshot of the site taken at this date (UTC); jobs that
# report "as of now" over the delivered snapshot use it.
SNAPSHOT_DATE = dt.date(2022, 9, 25)

# First day of the calendar dimension.
CALENDAR_START = dt.date(2010, 1, 1)

# Canonical link prefixes used when a post arrives without its link.
QUESTION_URL_PREFIX = "https://stackoverflow.com/questions/"
ANSWER_URL_PREFIX = "https://stackoverflow.com/a/"


@dataclasses.dataclass(frozen=True)
class Options:
    """How the star schema is built.

    as_of:          the day the calendar ends and tenure and recency are measured at.
    calendar_start: the first calendar day; facts outside the calendar get NULL keys.
    active_days:    a user is active when last seen at most this many days before as_of.
    dedupe:         False follows the cleaning rules row for row (repeated deliveries
                    stay and multiply); True first keeps only the latest version of each
                    question, answer and catalog tag.
    """

    as_of: dt.date = dataclasses.field(default_factory=dt.date.today)
    calendar_start: dt.date = CALENDAR_START
    active_days: int = 90
    question_url_prefix: str = QUESTION_URL_PREFIX
    answer_url_prefix: str = ANSWER_URL_PREFIX
    dedupe: bool = False

    def with_dedupe(self, dedupe: bool = True) -> "Options":
        return dataclasses.replace(self, dedupe=dedupe)
