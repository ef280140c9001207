"""Predict the probability that a view is followed by an order from the same user."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from clicktide.functions.event_time import saturating_add
from clicktide.functions.text import page_path
from clicktide.operators import ordered
from clicktide.operators.navigation import filter_navigable_views
from clicktide.operators.skew import join_lookup
from clicktide.operators.users import filter_timed_user_views
from clicktide.storage import materialize

# Feature columns produced by ``examples``, most predictive first.
FEATURES = ("path", "previous_path", "user_id")

# Smoothing strength: the evidence, in orders, needed to move a factor halfway from 1 to its observed value.
PRIOR_ORDERS = 3.0

# Models are validated on the most recent views, covering this fraction of the positive examples, if there are enough.
# A ROC AUC gain is significant above MIN_VALIDATION_GAIN / sqrt(validation positives), about two standard errors.
VALIDATION_FRACTION = 0.3
MIN_VALIDATION_ORDERS = 150
MIN_VALIDATION_GAIN = 0.4

MIN_PROBABILITY = 1e-12

FACTOR_SCHEMA = "feature string, value string, factor double"


def examples(
    views: DataFrame, orders: DataFrame | None = None, *, within_ms: int = 0
) -> DataFrame:
    """Return each navigable view with its features and ``order_ms``, the user's next order within ``within_ms``, if any.

    Views and orders are unioned into one timeline per user, so features and labels need only a single shuffle.
    """
    timeline_df = filter_navigable_views(views).select(
        "seq", "user_id", "ts_ms", page_path().alias("path"), lit(0).alias("is_order")
    )
    if orders is not None:
        order_events_df = filter_timed_user_views(orders).select(
            "user_id", "ts_ms", lit(0).alias("seq"), lit(1).alias("is_order")
        )
        timeline_df = timeline_df.unionByName(
            order_events_df.distinct(), allowMissingColumns=True
        )
    enriched_df = ordered.running(
        timeline_df,
        keys=["user_id"],
        order=["ts_ms", "is_order", "seq"],
        previous_path=ordered.previous_non_null(col("path")),
        order_ms=ordered.suffix_min(when(col("is_order") == 1, col("ts_ms"))),
    )
    return enriched_df.filter(col("is_order") == 0).select(
        "seq",
        "ts_ms",
        "user_id",
        "path",
        # Paths never contain a question mark, so it is a safe sentinel for the user's first view.
        coalesce("previous_path", lit("?")).alias("previous_path"),
        when(
            col("order_ms") <= saturating_add("ts_ms", within_ms), col("order_ms")
        ).alias("order_ms"),
    )


def get_examples_as_of(labelled_df: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return point-in-time examples, ignoring views and orders at or after ``cutoff_ms``."""
    history_df = labelled_df.filter(col("ts_ms") < cutoff_ms)
    return history_df.withColumn(
        "order_ms", when(col("order_ms") < cutoff_ms, col("order_ms"))
    )


@dataclass(frozen=True)
class OrderPropensityModel:
    """Models the odds of an order as base odds times one factor per feature. Unseen values get a factor of 1.

    Features are fitted sequentially, each to the residual of the previous ones. That takes one aggregation
    per feature instead of a pass over all views per optimiser step.
    """

    factors: DataFrame

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> OrderPropensityModel:
        """Fit per-path conversion rates, or the full model if it does significantly better on the latest examples."""
        return (
            cls._with_all_features(labelled_df)
            if cls._features_pay_off(labelled_df)
            else cls._by_path(labelled_df)
        )

    @classmethod
    def _features_pay_off(cls, labelled_df: DataFrame) -> bool:
        positive_ts = when(col("order_ms").isNotNull(), col("ts_ms"))
        n_positives, split_ms = labelled_df.agg(
            count(positive_ts), percentile_approx(positive_ts, 1 - VALIDATION_FRACTION)
        ).first()
        if n_positives * VALIDATION_FRACTION < MIN_VALIDATION_ORDERS:
            return False
        train_df = get_examples_as_of(labelled_df, split_ms)
        validation_df = labelled_df.filter(col("ts_ms") >= split_ms)
        baseline_auc, full_auc = (
            _area_under_curve(fit(train_df).score(validation_df))
            for fit in (cls._by_path, cls._with_all_features)
        )
        return full_auc - baseline_auc > MIN_VALIDATION_GAIN / math.sqrt(
            n_positives * VALIDATION_FRACTION
        )

    @classmethod
    def _by_path(cls, labelled_df: DataFrame) -> OrderPropensityModel:
        base_df = _base_odds(labelled_df)
        conversion_rate = greatest(count("order_ms") / count("*"), lit(MIN_PROBABILITY))
        factors_df = labelled_df.groupBy(
            lit("path").alias("feature"), col("path").alias("value")
        ).agg((_odds(conversion_rate) / base_df.first().factor).alias("factor"))
        return cls(base_df.unionByName(materialize(factors_df)))

    @classmethod
    def _with_all_features(cls, labelled_df: DataFrame) -> OrderPropensityModel:
        n_views = count("*")
        n_positives = count("order_ms")
        fitted_factors = [_base_odds(labelled_df)]
        for index, feature in enumerate(FEATURES):
            scored_df = cls(reduce(DataFrame.unionByName, fitted_factors)).score(
                labelled_df, FEATURES[:index]
            )
            expected_rate = avg("probability")
            prior_views = PRIOR_ORDERS / expected_rate
            observed_rate = (n_positives + PRIOR_ORDERS) / (n_views + prior_views)
            factors_df = scored_df.groupBy(
                lit(feature).alias("feature"), col(feature).alias("value")
            ).agg((_odds(observed_rate) / _odds(expected_rate)).alias("factor"))
            fitted_factors.append(materialize(factors_df))
        return cls(reduce(DataFrame.unionByName, fitted_factors))

    def save(self, path: str) -> None:
        self.factors.write.partitionBy("feature").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OrderPropensityModel:
        return cls(spark.read.schema(FACTOR_SCHEMA).parquet(path))

    def score(self, df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
        """Add the ``probability`` of an order to rows produced by ``examples``."""
        odds = lit(self.factors.filter(col("feature") == "base").first().factor)
        joined_df = df
        for feature in features:
            factors_df = self.factors.filter(col("feature") == feature).select(
                col("value").alias(feature), col("factor").alias(f"_{feature}")
            )
            joined_df = join_lookup(joined_df, factors_df, feature)
            odds = odds * coalesce(f"_{feature}", lit(1.0))
        return joined_df.select(*df.columns, (odds / (1 + odds)).alias("probability"))


def _odds(probability: Column) -> Column:
    return probability / greatest(1 - probability, lit(MIN_PROBABILITY))


def _base_odds(labelled_df: DataFrame) -> DataFrame:
    conversion_rate = greatest(
        try_divide(count("order_ms"), count("*")), lit(MIN_PROBABILITY)
    )
    base_df = labelled_df.agg(_odds(conversion_rate).alias("factor"))
    return materialize(
        base_df.select(lit("base").alias("feature"), lit("").alias("value"), "factor")
    )


def _area_under_curve(scored_df: DataFrame) -> float:
    """Approximate ROC AUC from a log-odds histogram with bucket width 0.01, which bounds the rows collected."""
    bucket = floor(100 * log(_odds(col("probability")))).alias("bar")
    histogram = (
        scored_df.groupBy(bucket)
        .agg(count("order_ms"), count("*") - count("order_ms"))
        .orderBy("bar")
        .collect()
    )
    concordant_pairs = n_positives = n_negatives = 0
    for _, bucket_positives, bucket_negatives in histogram:
        concordant_pairs += bucket_positives * (n_negatives + bucket_negatives / 2)
        n_positives = n_positives + bucket_positives
        n_negatives = n_negatives + bucket_negatives
    return (
        concordant_pairs / (n_positives * n_negatives)
        if n_positives and n_negatives
        else 0.5
    )
