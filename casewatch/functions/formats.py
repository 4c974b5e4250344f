"""Validation and parsing of the timestamp and identifier formats used in messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO local date-time with optional seconds and up to nine fractional digits.
_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?\z"
# Five groups of hex digits.
_UUID_PATTERN = r"\A\p{XDigit}+(-\p{XDigit}+){4}\z"
_UUID_MAX_LENGTH = 36


def is_local_time(text: Column) -> Column:
    """Check whether ``text`` is a valid ISO local date-time.

    Both checks are needed: the cast accepts date-only values and time zones, while the regex
    accepts invalid dates such as 30 February.
    """
    return text.rlike(_LOCAL_TIME_PATTERN) & parse_local_time(text).isNotNull()


def parse_local_time(text: Column) -> Column:
    """Parse ``text`` as ``timestamp_ntz``, truncated to microseconds."""
    return text.try_cast("timestamp_ntz")


def nano_of_second(text: Column) -> Column:
    """Extract the fractional second as nanoseconds, to order changes within one microsecond."""
    fraction = F.substring(text, len("yyyy-MM-ddTHH:mm:ss.") + 1, 9)
    return F.rpad(fraction, 9, "0").try_cast("bigint")


def is_uuid(text: Column) -> Column:
    return (F.length(text) <= _UUID_MAX_LENGTH) & text.rlike(_UUID_PATTERN)
