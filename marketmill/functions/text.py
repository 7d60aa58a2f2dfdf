"""String helpers that treat all Unicode whitespace alike, including tabs and non-breaking spaces."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketmill.functions.columns import ColumnOrName, as_column


def strip(text: ColumnOrName) -> Column:
    # The lookbehind avoids quadratic rescanning of long runs of interior whitespace.
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def text_before(text: ColumnOrName, separator: str) -> Column:
    """Return the trimmed text before the first separator, or the entire trimmed text if there is none."""
    return strip(F.substring_index(text, separator, 1))


def word_count(text: ColumnOrName) -> Column:
    return F.regexp_count(text, F.lit(r"(?U)\S+"))


def contains_any_ignore_case(text: ColumnOrName, *substrings: str) -> Column:
    """Check whether the text contains any of the given ASCII substrings, ignoring case."""
    return as_column(text).rlike("(?i)" + "|".join(map(re.escape, substrings)))


def equals_ignore_case(text: ColumnOrName, expected: str) -> Column:
    """Check whether the text equals the given ASCII string, ignoring case."""
    return as_column(text).rlike(rf"(?i)\A{re.escape(expected)}\z")
