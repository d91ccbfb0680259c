"""Deterministic, content-based identifiers that are stable across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    greatest,
    length,
    lit,
    lower,
    lpad,
    md5,
    regexp_replace,
    to_json,
    unhex,
)


def digest(*columns: Column | str) -> Column:
    """Compute a 128-bit hash of the columns that distinguishes null from '' and ('ab', 'c') from ('a', 'bc')."""
    string_cols = [
        (col(column) if isinstance(column, str) else column).cast("string")
        for column in columns
    ]
    return unhex(md5(to_json(array(*string_cols))))


def stable_uuid(*columns: Column | str) -> Column:
    """Generate a name-based (version 3) UUID from the columns, as a lowercase string."""
    hex_digest = lower(F.hex(digest(*columns)))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def sequence_key(prefix: str, number: Column, min_digits: int) -> Column:
    """Build a key from the prefix and the number, zero-padded to at least ``min_digits`` and never truncated."""
    digits = number.cast("string")
    return concat(
        lit(prefix), lpad(digits, greatest(length(digits), lit(min_digits)), "0")
    )
