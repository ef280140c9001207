"""Test corpus helpers. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a b c d",
    "Ünï 😀 çödé\x00 İß",
    "same text",
    "same text",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus one whose name needs quoting, all set to the literal 'extra'."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def records(df: DataFrame, order_by: Sequence[str] = ("doc_id",)) -> list[dict]:
    return df.toArrow().sort_by([(name, "ascending") for name in order_by]).to_pylist()
