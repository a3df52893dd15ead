"""Parsing, formatting and arithmetic for timezone-naive timestamps.

Every timestamp in the warehouse is a `timestamp_ntz`. Spark's `to_timestamp`, `date_format` and
`date_trunc` convert through the session time zone, which shifts values that fall in a
daylight-saving gap. These expressions are independent of the session time zone.
"""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    date_format,
    dayofmonth,
    find_in_set,
    floor,
    hour,
    lit,
    make_dt_interval,
    month,
    octet_length,
    substring,
    when,
    year,
)

from salestrata.functions.text import ascii_lower, is_full_match

# Sale timestamp formats used by the source systems, numbered from 1. Each has a unique length.
SOURCE_PATTERNS = (
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "yyyy/MM/dd",
    "dd-MMM-yyyy HH:mm:ss",
)
STANDARD_PATTERN = SOURCE_PATTERNS[0]

_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_FIELD = re.compile("[A-Za-z]+")
_FIELD_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def time_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse a timestamp in one of the source patterns, returning null if it is invalid.

    The entire untrimmed string must match, with zero-padded fields and a valid date and time. The
    pattern is selected by string length, which avoids the cost of failed parse attempts.
    """
    length = octet_length(text)
    iso_candidates = [
        when(
            (length == len(pattern)) & _matches_pattern(text, pattern),
            _to_iso_string(text, pattern),
        )
        for pattern in SOURCE_PATTERNS
    ]
    return coalesce(*iso_candidates).try_cast("timestamp_ntz")


def pattern_number(readable_text: Column) -> Column:
    """Return the 1-based source pattern index. Assumes `parse_time` can parse the string."""
    lengths = lit([len(pattern) for pattern in SOURCE_PATTERNS])
    return array_position(lengths, octet_length(readable_text)).cast("int")


def format_time(time: Column, pattern: str = STANDARD_PATTERN) -> Column:
    """Format a timestamp with a source pattern, truncating the fields the pattern omits."""
    date_pattern, separator, time_pattern = pattern.partition(" ")
    time_part = substring(
        time.cast("string"), len("yyyy-MM-dd "), len(separator + time_pattern)
    )
    return concat(date_format(time.cast("date"), date_pattern), time_part)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return floor(seconds_between(time_literal(datetime(1970, 1, 1)), time)).cast(
        "bigint"
    )


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(time))


def date_key(date: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return is_full_match(
        text, _FIELD.sub(lambda field: _FIELD_REGEXES[field.group()], pattern)
    )


def _to_iso_string(text: Column, pattern: str) -> Column:
    """Reorder the date fields as year-month-day, followed by the unchanged time part."""
    if pattern == STANDARD_PATTERN:
        return text
    date_pattern = pattern.partition(" ")[0]
    fields = {
        field.group(): substring(text, field.start() + 1, len(field.group()))
        for field in _FIELD.finditer(date_pattern)
    }
    if "MMM" in fields:
        fields["MM"] = find_in_set(ascii_lower(fields["MMM"]), lit(_MONTH_NAMES)).cast(
            "string"
        )
    time_part = substring(text, len(date_pattern) + 1, len(pattern))
    dash = lit("-")
    return concat(fields["yyyy"], dash, fields["MM"], dash, fields["dd"], time_part)
