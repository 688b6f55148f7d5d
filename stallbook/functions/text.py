"""String helpers for cleaning names, normalizing URLs and extracting words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    get,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    split,
)
from pyspark.sql.types import StringType

# Unicode whitespace, for use inside a regex character class. Java's \s alone doesn't match no-break spaces.
WHITE_SPACE = r"\s\x85\p{Z}"
LETTERS_AND_DIGITS = r"\p{L}\p{Nd}"


def trim_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    whitespace = f"[{WHITE_SPACE}]"
    return regexp_replace(
        text,
        rf"\A{whitespace}++|{whitespace}(?<!{whitespace}{whitespace}){whitespace}*+\z",
        "",
    )


def get_line(text: Column, line_number: int) -> Column:
    """Return the line at the 1-based ``line_number``, or null if it is out of range."""
    return get(split(text, "\n"), line_number - 1)


def first_containing(texts: Column, substring: str) -> Column:
    return get(F.filter(texts, lambda text: text.contains(substring)), 0)


def absolute_url(href: Column) -> Column:
    """Add the https scheme to a protocol-relative URL (one starting with '//')."""
    return regexp_replace(href, r"\A//", "https://")


def letters_and_digits(text: Column) -> Column:
    return regexp_replace(text, f"[^{LETTERS_AND_DIGITS}]+", "")


def distinct_words(text: Column) -> Column:
    """Return the distinct alphanumeric tokens, NFC-normalized and lowercased.

    Spark has no Unicode normalization, so that step runs in a pandas UDF. Deduplicate the texts first.
    """
    normalized = pandas_udf(lambda texts: texts.str.normalize("NFC"), StringType())(
        text
    )
    return array_distinct(
        regexp_extract_all(lower(normalized), lit(f"[{LETTERS_AND_DIGITS}]+"), 0)
    )
