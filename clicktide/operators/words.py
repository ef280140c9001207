"""Word counts over lines of text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, posexplode

from clicktide.functions.text import words
from clicktide.operators import ordered


def word_counts(lines: DataFrame) -> DataFrame:
    """Count each word in batch or streaming input. Partial aggregation combines common words before the shuffle."""
    occurrences = lines.select(explode(words(col("line"))).alias("word"))
    return occurrences.groupBy("word").agg(count("*").alias("occurrences"))


def explode_words(lines: DataFrame) -> DataFrame:
    """Return one row per ``word``, with its line's ``seq`` and its 1-based position in the line as ``word_no``."""
    exploded = lines.select(
        "seq", posexplode(words(col("line"))).alias("place", "word")
    )
    return exploded.select("seq", (col("place") + 1).alias("word_no"), "word")


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Return each word occurrence with the word's running count in arrival order."""
    occurrences = explode_words(lines)
    return ordered.running(
        occurrences,
        keys=["word"],
        order=["seq", "word_no"],
        occurrences=ordered.count(),
    )
