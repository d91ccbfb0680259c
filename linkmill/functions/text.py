"""Text normalization and trigram similarity."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    trim,
    upper,
)

# A word is a run of Unicode letters or decimal digits; everything else separates words.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"
SEPARATOR_PATTERN = r"[^\p{L}\p{Nd}]+"

# When words are separated by two spaces, their trigrams are the three-character windows not ending in two spaces.
TRIGRAM_PATTERN = r"(?=(.(?!  )..))."

# Legal entity designators, which do not help identify a business.
LEGAL_FORMS = ("llc", "inc", "co", "corp", "ltd", "lp", "company", "holdings")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    column = col(text) if isinstance(text, str) else text
    return column.isNotNull() & (column != "")


def city_key(city: Column | str) -> Column:
    """Normalize a city into the grouping key used by reports: uppercased and trimmed, with null as ''."""
    return upper(trim(null_to_empty(city)))


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase words, preserving order. Null yields an empty array."""
    return regexp_extract_all(lower(null_to_empty(text)), lit(WORD_PATTERN), 0)


def trigrams(text: Column | str) -> Column:
    """Extract distinct trigrams from the lowercased words, padding each word with two spaces before and one after."""
    normalized = regexp_replace(lower(null_to_empty(text)), SEPARATOR_PATTERN, "  ")
    padded = concat(lit("  "), normalized, lit(" "))
    return array_distinct(regexp_extract_all(padded, lit(TRIGRAM_PATTERN), 1))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Compute the Jaccard similarity of two duplicate-free arrays as a 32-bit float, or 0 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return (
        intersection_size
        / greatest(size(left) + size(right) - intersection_size, lit(1))
    ).cast("float")


def remove_legal_forms(name: Column | str) -> Column:
    """Normalize a business name and remove its legal forms. Periods are stripped first so 'L.L.C.' is one word."""
    without_periods = replace(name, lit("."), lit(""))
    return array_join(
        F.filter(words(without_periods), lambda word: ~word.isin(*LEGAL_FORMS)), " "
    )


def house_number(address: Column | str) -> Column:
    """Extract the first sequence of digits from an address, or '' if there is none."""
    return regexp_extract(null_to_empty(address), "[0-9]+", 0)


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd date, returning null if it is missing or invalid."""
    # Spark's cast alone would also accept partial dates and year 0.
    return regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )
