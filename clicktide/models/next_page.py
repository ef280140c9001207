"""Predict which URL a visitor opens next."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from clicktide.functions.text import page_path
from clicktide.operators.navigation import with_transitions
from clicktide.operators.skew import join_lookup

RULE_SCHEMA = "level string, context string, target string"


def _backoff_contexts() -> dict[str, Column]:
    """Return the context column for each backoff level, from most to least specific."""
    return {"url": col("url"), "path": page_path(), "site": lit("")}


@dataclass(frozen=True)
class NextPageModel:
    """A first-order Markov model that backs off from the URL to its path and then to the whole site.

    ``rules`` holds the most frequent ``target`` for each context. It grows with the site, so it is kept as a DataFrame.
    """

    rules: DataFrame

    @classmethod
    def fit(cls, views: DataFrame) -> NextPageModel:
        transitions_df = (
            with_transitions(views)
            .filter(col("next_url").isNotNull())
            .groupBy("url", "next_url")
            .count()
        )
        levels = [
            struct(lit(level).alias("level"), key.alias("context"))
            for level, key in _backoff_contexts().items()
        ]
        counts_df = (
            transitions_df.select(inline(array(*levels)), "next_url", "count")
            .groupBy("level", "context", "next_url")
            .agg(F.sum("count").alias("moves"))
        )
        most_frequent_url = F.min(struct(-col("moves"), "next_url"))["next_url"]
        return cls(
            counts_df.groupBy("level", "context").agg(most_frequent_url.alias("target"))
        )

    def save(self, path: str) -> None:
        self.rules.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NextPageModel:
        return cls(spark.read.schema(RULE_SCHEMA).parquet(path))

    def predict(self, views: DataFrame) -> DataFrame:
        """Add ``predicted_url``, which is null only if the training data had no transitions."""
        site_rule = self.rules.filter(col("level") == "site").first()
        joined_df = views
        for level in ("url", "path"):
            rules_df = self.rules.filter(col("level") == level).select(
                col("context").alias(f"_{level}"), col("target").alias(f"_by_{level}")
            )
            joined_df = join_lookup(
                joined_df.withColumn(f"_{level}", _backoff_contexts()[level]),
                rules_df,
                f"_{level}",
            )
        fallback = lit(site_rule.target if site_rule else None)
        return joined_df.select(
            *views.columns,
            coalesce("_by_url", "_by_path", fallback).alias("predicted_url"),
        )
