"""Queries for navigation paths and for evaluating two models on a holdout of the last six hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clicktide import jobs
from clicktide.functions.event_time import HOUR_MS, SECOND_MS
from clicktide.models import holdout, order_propensity
from clicktide.models.next_page import NextPageModel
from clicktide.models.order_propensity import OrderPropensityModel
from clicktide.operators.navigation import with_transitions
from clicktide.plans import sql
from clicktide.sources.feeds import ORDER_FEED, PAGE_VIEWS
from clicktide.storage import materialize, create_scratch_folder

HOLDOUT_MS = 6 * HOUR_MS


def navigation_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's PageRank in the page transition graph."""
    return jobs.navigation.navigation_page_rank(spark, views=PAGE_VIEWS.path(data_dir))


def navigation_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each URL."""
    return jobs.navigation.navigation_click_depth(
        spark, views=PAGE_VIEWS.path(data_dir)
    )


NAVIGATION_CLICK_DEPTH_SQL = f"""
WITH RECURSIVE
steps AS MATERIALIZED (
    SELECT DISTINCT url, CASE WHEN lead(ts_ms) OVER own <= ts_ms + 1800000 THEN lead(url) OVER own END AS next_url
    FROM {sql.TIMED_USER_VIEWS} WHERE url IS NOT NULL WINDOW own AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
reached (url, depth) USING KEY (url) AS (
    SELECT DISTINCT url, 0 FROM steps WHERE url = '/'
    UNION ALL
    SELECT DISTINCT next_url, depth + 1 FROM reached JOIN steps USING (url)
    WHERE next_url NOT IN (SELECT url FROM recurring.reached))
SELECT url, depth FROM (SELECT DISTINCT url FROM steps) LEFT JOIN reached USING (url)"""


def next_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next page for each transition in the last six hours using a saved model trained on earlier views."""
    views = PAGE_VIEWS.table(spark, data_dir)
    model_path = (create_scratch_folder(spark) / "model").path
    cutoff_ms = holdout.cutoff_ms(views, holdout_ms=HOLDOUT_MS)
    jobs.navigation.train_next_page(
        spark, views=PAGE_VIEWS.path(data_dir), model=model_path, before_ms=cutoff_ms
    )
    transitions = with_transitions(views.filter(col("ts_ms") >= cutoff_ms)).filter(
        col("next_url").isNotNull()
    )
    return NextPageModel.load(spark, model_path).predict(
        transitions.select("seq", "url", "next_url")
    )


def order_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label (order within five seconds) and predicted probability for each view in the last six hours."""
    views = PAGE_VIEWS.table(spark, data_dir)
    model_path = (create_scratch_folder(spark) / "model").path
    cutoff_ms = holdout.cutoff_ms(views, holdout_ms=HOLDOUT_MS)
    labelled = materialize(
        order_propensity.examples(
            views, ORDER_FEED.table(spark, data_dir), within_ms=5 * SECOND_MS
        )
    )
    OrderPropensityModel.fit(
        order_propensity.get_examples_as_of(labelled, cutoff_ms)
    ).save(model_path)
    predictions = OrderPropensityModel.load(spark, model_path).score(
        labelled.filter(col("ts_ms") >= cutoff_ms)
    )
    return predictions.select(
        "seq", col("order_ms").isNotNull().alias("ordered"), "probability"
    )
