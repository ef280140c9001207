"""Enrich views with the shop's page catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clicktide.functions.text import page_path
from clicktide.operators.skew import join_lookup
from clicktide.operators.visitors import (
    aggregate_group_traffic,
    with_hour_start,
    with_views_per_visitor,
)


def with_sections(views: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each view's ``page_path``, whether that page is in the catalog (``listed``), and its ``site_section``."""
    page_lookup = pages.select("page_path", lit(True).alias("listed"), "site_section")
    return join_lookup(
        views.withColumn("page_path", page_path()), page_lookup, "page_path"
    ).fillna(False, ["listed"])


def section_traffic(views: DataFrame, pages: DataFrame) -> DataFrame:
    """Aggregate views, visitors and views per visitor by section and hour. Views without a section form one group."""
    return with_views_per_visitor(
        aggregate_group_traffic(
            with_sections(with_hour_start(views), pages),
            ["site_section", "hour_start_ms"],
        )
    )
