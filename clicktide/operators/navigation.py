"""The navigation graph of user transitions between URLs."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from clicktide.functions.event_time import MINUTE_MS, saturating_add
from clicktide.operators import ordered
from clicktide.operators.skew import Salting
from clicktide.operators.users import filter_timed_user_views
from clicktide.session import settings, get_shuffle_partitions
from clicktide.storage import IterationCheckpointer, cached, materialize

MAX_PAUSE_MS = 30 * MINUTE_MS

# Number of iterations planned as one query before checkpointing and testing for convergence.
STEPS_PER_TABLE = 6
EXTRAPOLATIONS = 5
MAX_STEPS = 5_000

# Approximate limits on links per task in a PageRank iteration, and on one URL's links per salt bucket.
LINKS_PER_TASK = 1_000_000
LINKS_PER_PART = 10_000

# Path doubling in the depth search: iterations before it starts, maximum out-degree, and maximum shortcut length.
STEPS_BEFORE_LEAPS = 12
MAX_CHAIN_BRANCHES = 4
MAX_LEAP = 2**24


def filter_navigable_views(views: DataFrame) -> DataFrame:
    """Return the views that have a user, a URL and a timestamp."""
    return (
        filter_timed_user_views(views)
        .filter(col("url").isNotNull())
        .select("seq", "user_id", "url", "ts_ms")
    )


def with_transitions(
    views: DataFrame, *, max_pause_ms: int = MAX_PAUSE_MS
) -> DataFrame:
    """Return navigable views, with ``next_url`` and ``next_ts_ms`` set where the user moved to a different URL."""
    with_next_view = ordered.running(
        filter_navigable_views(views),
        keys=["user_id"],
        order=["ts_ms", "seq"],
        after=ordered.next_value(struct("url", "ts_ms")),
    )
    is_transition = (col("after.url") != col("url")) & (
        col("after.ts_ms") <= saturating_add("ts_ms", max_pause_ms)
    )
    target = when(is_transition, col("after"))
    return with_next_view.withColumns(
        {"next_url": target["url"], "next_ts_ms": target["ts_ms"]}
    ).drop("after")


@dataclass(frozen=True)
class SiteGraph:
    """A directed graph of viewed ``urls``, with ``links`` from ``url`` to ``next_url`` weighted by ``moves``."""

    urls: DataFrame
    links: DataFrame


def build_site_graph(
    views: DataFrame, *, max_pause_ms: int = MAX_PAUSE_MS
) -> SiteGraph:
    """Build the navigation graph, materialized so that iterative algorithms do not rescan the views."""
    transitions = with_transitions(views, max_pause_ms=max_pause_ms)
    transition_counts = materialize(
        transitions.groupBy("url", "next_url").agg(F.count("*").alias("moves"))
    )
    return SiteGraph(
        transition_counts.select("url").distinct(),
        transition_counts.filter(col("next_url").isNotNull()),
    )


def page_rank(
    graph: SiteGraph, *, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each URL's PageRank ``score``, weighted by transition count, to a relative error within ``tolerance``.

    Scores are proportional to the solution of ``w = 1 + damping * (inbound contributions of w)``, since dangling
    nodes distribute their score uniformly, as random jumps do. If one iteration changes every weight by between
    ``low`` and ``high``, each is between ``1 - high`` and ``1 - low`` times its exact value. The loop therefore
    stops on a proven error bound rather than after a fixed number of iterations.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must lie in [0, 1), not at {damping}")
    spark = graph.links.sparkSession
    pages = materialize(_index_pages(graph))
    cores = min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    num_partitions = cores * (
        1 + (graph.links.count() + pages.count()) // (cores * LINKS_PER_TASK)
    )
    links = (
        _index_links(graph, pages)
        .repartition(num_partitions, "page", "part")
        .sortWithinPartitions("next_page")
    )
    # Links are partitioned once and cached. Each iteration shuffles only weights and needs no adaptive replanning.
    fixed_partitioning_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, fixed_partitioning_conf), cached(links):
        scores = _iterate_until_converged(pages, links, damping, tolerance)
    return pages.join(scores, "page").select("url", "score")


def _index_pages(graph: SiteGraph) -> DataFrame:
    """Return each URL with its ``page`` ID, ``outgoing`` transition count and number of salt buckets (``parts``)."""
    num_buckets = ceil(F.count("*") / LINKS_PER_PART).cast("int")
    sources = graph.links.groupBy("url").agg(
        F.sum("moves").alias("outgoing"), num_buckets.alias("parts")
    )
    pages = graph.urls.join(sources, "url", "left").fillna(1, "parts")
    return pages.withColumn("page", monotonically_increasing_id())


def _index_links(graph: SiteGraph, pages: DataFrame) -> DataFrame:
    """Return links from ``page`` to ``next_page``, with a salt (``part``) and a ``share`` of the page's transitions."""
    salt = pmod(F.hash("next_url"), col("parts")).alias("part")
    shares = Salting.measure(["url"], left=graph.links).join(graph.links, pages)
    shares = shares.select(
        "page", salt, "next_url", (col("moves") / col("outgoing")).alias("share")
    )
    targets = pages.select("url", "page").toDF("next_url", "next_page")
    links = (
        Salting.measure(["next_url"], left=graph.links)
        .join(shares, targets)
        .drop("next_url")
    )
    # Self-loops with a null share retain pages without inbound links and carry each page's previous weights.
    self_loops = pages.select(
        "page", lit(0).alias("part"), col("page").alias("next_page")
    )
    return links.unionByName(self_loops, allowMissingColumns=True)


def _iterate_until_converged(
    pages: DataFrame, links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    weight = col("weight")
    prev_weight = col("former")
    weights = pages.select("page", "parts").withColumns(
        {"weight": lit(1.0), "former": lit(1.0)}
    )
    checkpointer = IterationCheckpointer()
    for checkpoint_index in range(MAX_STEPS // STEPS_PER_TABLE):
        for _ in range(STEPS_PER_TABLE):
            weights = _propagate_weights(links, weights, damping)
        weights = checkpointer.advance(weights)
        total_weight, min_delta, max_delta = weights.agg(
            F.sum(prev_weight), F.min(weight - prev_weight), F.max(weight - prev_weight)
        ).first()
        if total_weight is None or max_delta - min_delta <= tolerance * (1 - max_delta):
            return weights.select(
                "page", (prev_weight / lit(total_weight)).alias("score")
            )
        if checkpoint_index < EXTRAPOLATIONS:
            # The slowest-decaying error terms shrink by exactly damping**2 in two iterations, so they can be cancelled
            # (power extrapolation, Haveliwala et al. 2003). This amplifies other terms, so it is only done a few times.
            weights = weights.withColumn(
                "weight",
                (weight - damping**2 * col("before_former")) / (1 - damping**2),
            )
    raise ArithmeticError(
        f"PageRank did not come within {tolerance} in {MAX_STEPS} steps"
    )


def _propagate_weights(
    links: DataFrame, weights: DataFrame, damping: float
) -> DataFrame:
    is_self_loop = col("share").isNull()
    salted_weights = weights.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    weighted_links = links.join(salted_weights.hint("shuffle_hash"), ["page", "part"])
    return weighted_links.groupBy(col("next_page").alias("page")).agg(
        (1 + damping * coalesce(F.sum(col("weight") * col("share")), lit(0.0))).alias(
            "weight"
        ),
        F.max(when(is_self_loop, col("weight"))).alias("former"),
        F.max(when(is_self_loop, col("former"))).alias("before_former"),
        F.max(when(is_self_loop, col("parts"))).alias("parts"),
    )


def click_depth(graph: SiteGraph, *, start_url: str) -> DataFrame:
    """Compute each URL's ``depth``: the shortest path length from ``start_url``, or null if unreachable.

    Runs a breadth-first search until no depth improves. Pagination and crawlers create chains of thousands of
    URLs, so a deep search uses path doubling to add shortcuts of 2, 4, 8... hops. Shortcuts represent real paths
    and all original links are retained, so they change the number of iterations but not the result.
    """
    edges = shortcuts = graph.links.select("url", "next_url", lit(1).alias("length"))
    source_salting = Salting.measure(["url"], left=edges)
    visited = frontier = materialize(
        graph.urls.filter(col("url") == start_url).withColumn("depth", lit(0))
    )
    checkpointer = IterationCheckpointer()
    for iteration in count(1):
        if frontier.isEmpty():
            return graph.urls.join(_min_depth_per_url(visited), "url", "left")
        if iteration % STEPS_PER_TABLE == 0:
            visited = checkpointer.advance(_min_depth_per_url(visited))
        if iteration > STEPS_BEFORE_LEAPS and not shortcuts.isEmpty():
            shortcuts_to_unvisited = shortcuts.join(
                visited.select(col("url").alias("next_url")), "next_url", "left_anti"
            )
            shortcuts = materialize(_double_hops(shortcuts_to_unvisited))
            edges = edges.unionByName(shortcuts)
        candidate_depths = source_salting.join(edges, frontier).select(
            col("next_url").alias("url"), (col("depth") + col("length")).alias("depth")
        )
        is_not_shorter = (col("url") == col("known_url")) & (
            col("depth") >= col("known_depth")
        )
        frontier = materialize(
            _min_depth_per_url(candidate_depths).join(
                visited.toDF("known_url", "known_depth"), is_not_shorter, "anti"
            )
        )
        visited = visited.unionByName(frontier)


def _min_depth_per_url(depths: DataFrame) -> DataFrame:
    return depths.groupBy("url").agg(F.min("depth").alias("depth"))


def _double_hops(edges: DataFrame) -> DataFrame:
    """Combine pairs of consecutive edges into shortcuts, using only low out-degree URLs to limit join fan-out."""
    extendable_edges = edges.join(
        edges.select(col("url").alias("next_url")), "next_url", "left_semi"
    )
    out_degrees = extendable_edges.groupBy("url").count()
    low_degree_edges = extendable_edges.join(
        out_degrees.filter(col("count") <= MAX_CHAIN_BRANCHES), "url", "left_semi"
    )
    next_edges = low_degree_edges.select("url", "next_url", "length").toDF(
        "next_url", "target", "onward_length"
    )
    return (
        low_degree_edges.join(next_edges, "next_url")
        .filter(col("url") != col("target"))
        .select(
            "url",
            col("target").alias("next_url"),
            (col("length") + col("onward_length")).alias("length"),
        )
        .filter(col("length") <= MAX_LEAP)
        .distinct()
    )
