"""String splitting and trimming helpers. No case conversion or Unicode normalization is applied."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, rtrim, split, substring_index, trim, when

# The space and all control characters below it. Other Unicode whitespace is treated as data.
TRIM_CHARS = "".join(chr(code) for code in range(ord(" ") + 1))

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def trim_padding(text: Column) -> Column:
    """Strip leading and trailing characters in the range U+0000 to U+0020."""
    return trim(text, lit(TRIM_CHARS))


def parse_strict_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a bigint. Return null for other input or on overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def words(line: Column) -> Column:
    """Tokenize a line on single spaces.

    Leading and consecutive spaces produce empty tokens, while trailing spaces are ignored. An empty line
    produces one empty token. A null or space-only line returns null, which explodes to no rows.
    """
    trimmed = rtrim(line)
    return when((trimmed != "") | (line == ""), split(trimmed, " "))


def page_path(url: Column | str = "url") -> Column:
    """Strip the query string from a URL, returning everything before the first question mark."""
    return substring_index(url, "?", 1)
