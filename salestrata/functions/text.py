"""Text helpers."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lit, replace, split, translate


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_full_match(text: Column, regex: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{regex})\z")


def non_empty_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings and drop empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
