"""Parsing of the JSON evidence stored with a link."""

from pyspark.sql import Column
from pyspark.sql.functions import array, struct, transform, when

from linkmill.functions.json import parse_json

# Evidence fields and their data types. A source may omit any of them.
EVIDENCE_TYPES = {
    "name_similarity": "float",
    "city_match": "boolean",
    "source_name": "string",
    "source_city": "string",
    "total_receipts": "decimal(15,2)",
    "liquor_receipts": "decimal(15,2)",
    "wine_receipts": "decimal(15,2)",
    "beer_receipts": "decimal(15,2)",
}


def _cast_evidence_value(text: Column, data_type: str) -> Column:
    # Validate first, because Spark's casts also accept strings such as 'yes' and 'NaN'.
    if data_type == "boolean":
        text = when(text.isin("true", "false"), text)
    elif data_type == "float":
        text = when(text.rlike(r"^[-+.\deE\s]+$"), text)
    return text.try_cast(data_type)


def read_evidence(evidence_json: Column | str, *keys: str) -> Column:
    """Parse the given evidence fields into a struct. A missing or invalid field is null without affecting the others.

    Values are parsed as strings first, because amounts are stored both as numbers and as numeric strings.
    """
    raw_fields = parse_json(
        evidence_json, f"struct<{', '.join(f'{key} string' for key in keys)}>"
    )

    def cast_fields(parsed: Column) -> Column:
        return struct(
            *(
                _cast_evidence_value(parsed[key], EVIDENCE_TYPES[key]).alias(key)
                for key in keys
            )
        )

    return transform(array(raw_fields), cast_fields)[0]


def evidence_receipts(evidence_json: Column | str) -> Column:
    """Extract ``total_receipts`` from a link's evidence as a decimal, exact to the cent."""
    return read_evidence(evidence_json, "total_receipts")["total_receipts"]
