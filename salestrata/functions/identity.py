"""Deterministic identifiers and pseudorandom values derived from a row's key.

Unlike `uuid()` and `rand()`, they are stable across task retries and changes in input
partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    overlay,
    sha2,
    shiftrightunsigned,
    substring,
    to_json,
    xxhash64,
)

_DOUBLE_BITS = 53
_HYPHEN_POSITIONS = (9, 14, 19, 24)


def stable_uuid(*key_columns: str) -> Column:
    """Return the first 128 bits of the key's SHA-256 as lowercase hex in 8-4-4-4-12 format."""
    key_json = to_json(array(*[col(name).cast("string") for name in key_columns]))
    uuid_str = substring(sha2(key_json, 256), 1, 32)
    for position in _HYPHEN_POSITIONS:
        uuid_str = overlay(uuid_str, lit("-"), position, 0)
    return uuid_str


def stable_fraction(*key_columns: str, seed: int) -> Column:
    """Hash the key and seed to a uniformly distributed value in [0, 1)."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_columns), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def fingerprint(*columns: str) -> Column:
    """Aggregate the columns into a row count and a checksum that is independent of row order."""
    row_hash = xxhash64(*columns, *(isnull(name) for name in columns))
    return concat_ws(" ", count("*"), F.sum(row_hash.cast("decimal(28,0)")))
