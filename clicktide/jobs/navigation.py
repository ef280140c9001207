"""Jobs for navigation path analysis, model training and batch inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktide.functions.event_time import MAX_TIMESTAMP_MS
from clicktide.jobs.registry import batch_job
from clicktide.models import order_propensity
from clicktide.models.next_page import NextPageModel
from clicktide.models.order_propensity import OrderPropensityModel
from clicktide.operators import navigation
from clicktide.sources.feeds import ORDER_FEED, PAGE_VIEWS
from clicktide.storage import materialize


@batch_job
def navigation_page_rank(
    spark: SparkSession, *, views: str, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each URL's PageRank in the graph of observed page transitions."""
    graph = navigation.build_site_graph(PAGE_VIEWS.read(spark, views))
    return navigation.page_rank(graph, damping=damping, tolerance=tolerance)


@batch_job
def navigation_click_depth(
    spark: SparkSession, *, views: str, start_url: str = "/"
) -> DataFrame:
    """Compute the shortest path length in clicks from a start URL to every other, over observed page transitions."""
    return navigation.click_depth(
        navigation.build_site_graph(PAGE_VIEWS.read(spark, views)), start_url=start_url
    )


@batch_job
def train_next_page(
    spark: SparkSession, *, views: str, model: str, before_ms: int = MAX_TIMESTAMP_MS
) -> None:
    """Train a next-page prediction model and save it to a new directory."""
    NextPageModel.fit(
        PAGE_VIEWS.read(spark, views).filter(col("ts_ms") < before_ms)
    ).save(model)


@batch_job
def predict_next_page(spark: SparkSession, *, views: str, model: str) -> DataFrame:
    """Predict the next URL for each view using a saved model."""
    return NextPageModel.load(spark, model).predict(
        navigation.filter_navigable_views(PAGE_VIEWS.read(spark, views))
    )


@batch_job
def train_order_propensity(
    spark: SparkSession,
    *,
    views: str,
    orders: str,
    model: str,
    within_ms: int = 5_000,
    before_ms: int = MAX_TIMESTAMP_MS,
) -> None:
    """Train a model of the probability that an order follows a view, and save it to a new directory."""
    labelled_df = order_propensity.examples(
        PAGE_VIEWS.read(spark, views),
        ORDER_FEED.read(spark, orders),
        within_ms=within_ms,
    )
    OrderPropensityModel.fit(
        materialize(order_propensity.get_examples_as_of(labelled_df, before_ms))
    ).save(model)


@batch_job
def score_order_propensity(spark: SparkSession, *, views: str, model: str) -> DataFrame:
    """Score each view with the probability that an order follows it, using a saved model."""
    scored_df = OrderPropensityModel.load(spark, model).score(
        order_propensity.examples(PAGE_VIEWS.read(spark, views))
    )
    return scored_df.select("seq", "user_id", "ts_ms", "probability")
