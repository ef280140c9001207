"""Jobs that ingest raw feeds into clean page view tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clicktide.jobs.registry import stream_job
from clicktide.operators import catalog, parsing, records
from clicktide.sinks.tables import AppendTable
from clicktide.sources.feeds import (
    ANONYMOUS_USER,
    MONITOR_USER,
    PAGE_VIEWS,
    SITE_PAGES,
    VIEW_SCHEMA,
)
from clicktide.sources.topics import open_topic
from clicktide.streaming.arrival import ArrivalTracker
from clicktide.streaming.clicks import ClickFeed
from clicktide.streaming.memory import HistoryStore
from clicktide.streaming.runner import MicroBatch, Run


@stream_job()
def topic_landing(
    run: Run,
    *,
    servers: str,
    topic: str,
    group: str,
    properties_file: str | None = None,
) -> DataFrame:
    """Land each raw topic record exactly once in the 'records' table. A new job starts from the latest offsets."""
    return run.append_to(
        "records",
        open_topic(run.spark, servers, topic, properties_file).stream(run, group),
    )


@stream_job()
def ingest_click_lines(run: Run, *, lines: str, strict: bool = False) -> DataFrame:
    """Parse raw click lines into the 'views' table. Invalid lines are quarantined, or fail the job in strict mode."""
    feed = ClickFeed.single(run, lines)
    table = AppendTable(run.output / "views", VIEW_SCHEMA)
    run.consume(
        feed.stream,
        lambda batch: table.append(feed.views(batch, strict=strict), batch.id),
    )
    return table.read()


@stream_job()
def union_click_feeds(run: Run, *, web: str, mobile: str) -> DataFrame:
    """Parse and union the web and mobile click feeds into the 'views' table. Invalid lines are quarantined."""
    feed = ClickFeed.merged(run, web=web, mobile=mobile)
    table = AppendTable(run.output / "views", f"feed string, {VIEW_SCHEMA}")
    run.consume(feed.stream, lambda batch: table.append(feed.views(batch), batch.id))
    return table.read()


@stream_job()
def rejected_click_lines(run: Run, *, web: str, mobile: str) -> DataFrame:
    """Validate both click feeds and append each invalid line and its rejection reason to the 'quarantine' table."""
    return run.append_to(
        "quarantine",
        parsing.filter_invalid_clicks(
            ClickFeed.merged(run, web=web, mobile=mobile).stream
        ),
    )


@stream_job(by_arrival=True)
def deduplicate_views(run: Run, *, views: str) -> DataFrame:
    """Deduplicate views into the 'views' table, keeping the first arrival no matter how late duplicates arrive."""
    history = HistoryStore(
        run.output / "views", VIEW_SCHEMA, time="ts_ms", is_output=True
    )
    arrival_tracker = ArrivalTracker(run)

    def process_batch(batch: MicroBatch) -> None:
        arrival_tracker.advance(batch.rows, batch.id)
        history.admit(records.first_arrivals(batch.rows), batch.id, parsing.VIEW_FIELDS)

    run.consume(run.stream(PAGE_VIEWS, views).drop("received_at"), process_batch)
    return history.read()


@stream_job()
def catalog_lookup(run: Run, *, views: str, pages: str) -> DataFrame:
    """Enrich each view with its page path and site section, and append it to the 'views' table."""
    schema = (
        f"{PAGE_VIEWS.schema}, page_path string, listed boolean, site_section string"
    )
    table = AppendTable(run.output / "views", schema)
    pages_df = SITE_PAGES.read(run.spark, pages)
    run.consume(
        run.stream(PAGE_VIEWS, views),
        lambda batch: table.append(
            catalog.with_sections(batch.rows, pages_df), batch.id
        ),
    )
    return table.read()


@stream_job("monitor", "anonymous")
def split_views_by_account(
    run: Run,
    *,
    views: str,
    monitor: str = MONITOR_USER,
    anonymous: str = ANONYMOUS_USER,
) -> DataFrame:
    """Route views from the monitoring and anonymous accounts to their own tables, and the rest to the 'main' table."""
    names = ("main", monitor, anonymous)
    if len(set(names)) < len(names):
        raise ValueError(f"the three outputs need different names, not {names}")

    def split_views(df: DataFrame) -> tuple[DataFrame, ...]:
        return records.split_by_account(df, monitor=monitor, anonymous=anonymous)

    def process_batch(batch: MicroBatch) -> None:
        for table, split_df in zip(tables, split_views(batch.cache(batch.rows))):
            table.append(split_df, batch.id)

    stream = run.stream(PAGE_VIEWS, views).select(*parsing.VIEW_FIELDS)
    tables = [
        AppendTable(run.output / name, split_df.schema)
        for name, split_df in zip(names, split_views(stream))
    ]
    run.consume(stream, process_batch)
    main_df, monitor_df, anonymous_df = (
        table.read().select(lit(name).alias("output_name"), "*")
        for name, table in zip(names, tables)
    )
    return main_df.unionByName(monitor_df).unionByName(
        anonymous_df, allowMissingColumns=True
    )
