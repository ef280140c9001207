"""Batch and streaming word count jobs."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.jobs.registry import batch_job, stream_job
from clicktide.operators import words
from clicktide.sources.feeds import TEXT_LINES
from clicktide.sources.text_files import read_text_lines
from clicktide.streaming.changelog import log_running_count
from clicktide.streaming.runner import Run


@batch_job
def word_count_files(spark: SparkSession, *, folder: str) -> DataFrame:
    """Count the words in a directory of UTF-8 text files."""
    return words.word_counts(read_text_lines(spark, folder))


@stream_job()
def word_count_stream(run: Run, *, lines: str, plain_text: bool = False) -> DataFrame:
    """Upsert counts into the word_counts table, streaming from a feed of lines or a directory of plain text files."""
    stream = (
        read_text_lines(run.spark, lines, streaming=True)
        if plain_text
        else run.stream(TEXT_LINES, lines)
    )
    return run.upsert_to("word_counts", words.word_counts(stream), ["word"])


@stream_job(by_arrival=True)
def word_count_changelog(run: Run, *, lines: str) -> DataFrame:
    """Append every word occurrence to the changelog table with the word's running count."""
    occurrences_df = words.explode_words(run.stream(TEXT_LINES, lines))
    return log_running_count(
        run, occurrences_df, key="word", order=["seq", "word_no"], name="occurrences"
    )
