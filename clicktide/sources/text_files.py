"""Reader for directories of UTF-8 text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, when


def read_text_lines(
    spark: SparkSession, path: str, *, streaming: bool = False
) -> DataFrame:
    """Read text files into a ``line`` column. Lines end at LF or CRLF; any other CR is part of the text."""
    reader = spark.readStream if streaming else spark.read
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return reader.text(path, lineSep="\n").select(line.alias("line"))
