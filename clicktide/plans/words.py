"""Word count queries."""

from pyspark.sql import DataFrame, SparkSession

from clicktide import jobs
from clicktide.operators import words
from clicktide.plans import sql
from clicktide.sources.feeds import TEXT_LINES
from clicktide.streaming.runner import Run


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the stream of text lines."""
    return jobs.words.word_count_stream(
        Run.once(spark), lines=TEXT_LINES.path(data_dir)
    )


WORD_COUNT_STREAM_SQL = f"SELECT word, count(*) AS occurrences FROM {sql.explode_words_sql('text_lines')} GROUP BY word"


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of each word, with one row per occurrence."""
    return words.running_word_counts(TEXT_LINES.table(spark, data_dir))


WORD_COUNT_CHANGELOG_SQL = f"""
SELECT seq, word_no, word, row_number() OVER (PARTITION BY word ORDER BY seq, word_no) AS occurrences
FROM {sql.explode_words_sql("text_lines")}"""
