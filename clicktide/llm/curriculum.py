"""Mix data sources with weights that change during training, using only built-in DataFrame functions.

A schedule defines a source's weight at evenly spaced points from the start of training (0) to the end (1), with
linear interpolation in between. Its integral determines the source's share of the mix, and its cumulative integral
determines how many words the source should have supplied at each point. Each source's documents are sampled in a
deterministic pseudo-random order, once per epoch. A document's position is the point in training at which that
cumulative word count reaches the document's midpoint.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clicktide.session import get_shuffle_partitions
from clicktide.storage import materialize

Schedule = Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
RANGES_PER_TASK = 4


@dataclass(frozen=True)
class Curriculum:
    """Weight schedules and sampling limits for a data mix.

    Sources are sorted by code point (nulls last) and assigned schedules from ``rotation`` round-robin, unless
    overridden in ``named``. The total target is ``budget`` times the corpus word count, with each source capped at
    ``max_epochs`` times its own word count. A capped source's shortfall is redistributed to the others by weight.
    """

    rotation: Sequence[Schedule] = ((1, 1),)
    named: Mapping[str, Schedule] = field(default_factory=dict)
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        schedules = [*self.rotation, *self.named.values()]
        if not self.rotation or any(
            len(schedule) < 2 or min(schedule) < 0 for schedule in schedules
        ):
            raise ValueError(
                "a schedule needs weights for the start and the end at least, and none below zero"
            )
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the budget must not be negative, and max_epochs must be positive"
            )


# Mean weights are 5, 2 and 1. High-weight sources dominate early, and low-weight sources ramp up towards the end.
STANDARD_CURRICULUM = Curriculum(
    rotation=((5.5, 5.25, 4), (2, 2, 2), (0.5, 0.75, 2)), budget=1.5, max_epochs=2
)


def word_count(column: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(column, lit(WORD_PATTERN)), lit(0)).cast("long")


def plan_mix(
    docs: DataFrame, curriculum: Curriculum, size: Column | None = None
) -> DataFrame:
    """Plan how often and when each document is sampled. Requires ``doc_id`` and ``source``, and shuffles rows once.

    Adds ``size`` (the word count of ``text`` by default), the source's ``source_size`` and ``target``, ``positions``
    (ascending, from 0 to 1), and ``taken`` (size times the number of positions). Documents are never split, so a
    source deviates from its target by at most half a document. The input is scanned twice, and the result does not
    depend on its partitioning.

    A null source is treated as a regular source. Null and empty texts have size 0 and are never sampled; long texts
    are counted in full. Duplicate rows and rows with a null ID are sampled as separate documents, and ties in the
    sampling order are broken by ``doc_id`` and size. Empty input produces no rows. Input columns that share a name
    with one of the five added columns are replaced.
    """
    # Bucket each source by hash range so that no single task has to sum over an entire source.
    bucket_bits = (
        RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    doc_hash = xxhash64(lit(curriculum.seed), "doc_id")
    bucketed_docs = docs.select(
        struct("*").alias("doc"),
        _source_sort_key(col("source").cast("string")).alias("queue"),
        shiftright(doc_hash, 64 - bucket_bits).alias("stretch"),
        doc_hash.alias("lot"),
        coalesce(word_count() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
    )
    bucket_sizes = materialize(
        bucketed_docs.groupBy("queue", "stretch").agg(F.sum("size").alias("words"))
    )
    bucket_offsets = bucket_sizes.withColumn(
        "stretch_start", _exclusive_prefix_sum("words", ["queue"], ["stretch"])
    )
    bucket_offsets = materialize(
        bucket_offsets.join(_compute_source_targets(bucket_sizes, curriculum), "queue")
    )

    doc_offset = col("stretch_start") + _exclusive_prefix_sum(
        "size", ["queue", "stretch"], ["lot", "doc.doc_id", "size"]
    )
    epochs = sequence(lit(0), lit(ceil(curriculum.max_epochs) - 1))
    midpoints = transform(
        epochs,
        lambda epoch: epoch * col("source_size") + col("ahead") + col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda x: (x < col("target")) & (col("size") > 0)
    )
    plan = (
        bucketed_docs.join(bucket_offsets, ["queue", "stretch"])
        .withColumn("ahead", doc_offset)
        .withColumn(
            "positions",
            transform(
                sampled_midpoints, lambda x: _invert_schedule_cdf(x / col("target"))
            ),
        )
        .withColumn("taken", col("size") * F.size("positions"))
    )
    added_cols = ["size", "source_size", "target", "taken", "positions"]
    passthrough_cols = [
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return plan.select(*passthrough_cols, *added_cols)


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a ``plan_mix`` result to one row per sample with ``epoch`` and ``position``, range-sorted by position."""
    samples = transform(
        "positions",
        lambda pos, epoch: struct(epoch.alias("epoch"), pos.alias("position")),
    )
    return (
        plan.withColumn("positions", explode(samples))
        .withColumns({name: col("positions")[name] for name in ("epoch", "position")})
        .drop("positions")
        .orderBy("position", "doc_id", "epoch")
    )


def _source_sort_key(source: Column) -> Column:
    """Build a non-null sort key that preserves source ordering, with nulls last."""
    return coalesce(concat(lit("0"), source), lit("1"))


def _exclusive_prefix_sum(
    column: str, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))


def _integrate_schedule(schedule: Schedule) -> Column:
    """Return a struct of the schedule's ``weights`` and the cumulative ``areas`` under the curve at each point."""
    weights = [float(weight) for weight in schedule]
    trapezoids = [
        (left + right) / 2 / (len(weights) - 1) for left, right in pairwise(weights)
    ]
    return struct(
        lit(weights).alias("weights"),
        lit(list(accumulate(trapezoids, initial=0.0))).alias("areas"),
    )


def _compute_source_targets(
    bucket_sizes: DataFrame, curriculum: Curriculum
) -> DataFrame:
    """Compute each source's size, schedule and target. The unpartitioned windows only process one row per source.

    Targets are allocated by water-filling: sources reach their caps in ascending order of cap / weight. For each
    prefix of that order, assuming those sources are capped gives a candidate level (words per unit of weight) for
    the rest. The actual level is the maximum of these candidates.
    """
    index = (row_number().over(Window.orderBy("queue")) - 1) % len(curriculum.rotation)
    overrides = [
        when(
            col("queue") == _source_sort_key(lit(source)), _integrate_schedule(schedule)
        )
        for source, schedule in curriculum.named.items()
    ]
    all_sources = Window.partitionBy()
    ratio_asc = [try_divide("cap", "weight").asc_nulls_last(), asc("queue")]
    ratio_desc = [try_divide("cap", "weight").desc_nulls_first(), desc("queue")]
    remaining_words = F.sum("source_size").over(all_sources) * float(
        curriculum.budget
    ) - _exclusive_prefix_sum("cap", [], ratio_asc)
    remaining_weight = col("weight") + _exclusive_prefix_sum("weight", [], ratio_desc)
    return (
        bucket_sizes.groupBy("queue")
        .agg(F.sum("words").alias("source_size"))
        .withColumn(
            "schedule",
            coalesce(
                *overrides, array(*map(_integrate_schedule, curriculum.rotation))[index]
            ),
        )
        .withColumn("weight", element_at("schedule.areas", -1))
        .withColumn("cap", col("source_size") * float(curriculum.max_epochs))
        .withColumn(
            "level", coalesce(try_divide(remaining_words, remaining_weight), lit(0.0))
        )
        .withColumn(
            "target", least("cap", col("weight") * F.max("level").over(all_sources))
        )
        .select("queue", "source_size", "schedule", "target")
    )


def _invert_schedule_cdf(fraction: Column) -> Column:
    """Return the position at which the row's ``schedule`` reaches ``fraction`` of its total area.

    The schedule is piecewise linear, so this solves a quadratic equation within the matching segment.
    """
    weights = col("schedule.weights")
    areas = col("schedule.areas")
    num_segments = F.size(weights) - 1
    target_area = fraction * areas[num_segments]
    segment = (
        least(F.size(F.filter(areas, lambda area: area <= target_area)), num_segments)
        - 1
    )
    remaining_area = target_area - areas[segment]
    start_weight = weights[segment]
    slope = (weights[segment + 1] - start_weight) * num_segments
    end_weight = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
    )
    return segment / num_segments + coalesce(
        try_divide(2 * remaining_area, start_weight + end_weight), lit(0.0)
    )
