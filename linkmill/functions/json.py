"""Strict JSON parsing that returns null for any invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    sha2,
    size,
    struct,
    to_json,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column | str, data_type: str) -> Column:
    """Parse the text as ``data_type``, returning null unless it is exactly one JSON value of that type."""
    # Spark ignores content after the first value and coerces a single object to a one-element array. Parsing
    # "[<text>,null]" detects both: only a single well-typed value is followed by just the null sentinel.
    with_sentinel = from_json(
        concat(lit("["), text, lit(",null]")),
        f"array<{data_type}>",
        STRICT_JSON_OPTIONS,
    )
    validated = F.filter(
        array(with_sentinel),
        lambda parsed: (size(parsed) == 2) & get(parsed, 1).isNull(),
    )
    return get(get(validated, 0), 0)


def parse_objects(text: Column | str, fields_ddl: str) -> Column:
    """Parse a JSON array of objects into structs with the given DDL fields. Return null for any other input."""
    parsed = array(parse_json(text, f"array<struct<{fields_ddl}>>"))
    return get(
        F.filter(parsed, lambda items: forall(items, lambda item: item.isNotNull())), 0
    )


def is_json(text: Column | str) -> Column:
    """Check whether the text is a single well-formed JSON value. The result is never null."""
    # The input could spoof a fixed sentinel, but it cannot end with its own hash.
    sentinel = sha2(text, 256)
    parsed = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return coalesce(get(parsed, 1) == sentinel, lit(False))


def json_object(*fields: Column | str) -> Column:
    """Serialize the columns as a JSON object keyed by column name, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
