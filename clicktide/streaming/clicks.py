"""Raw click feed ingestion for streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicktide.operators import parsing
from clicktide.sinks.tables import AppendTable
from clicktide.sources.feeds import MOBILE_LINES, WEB_LINES
from clicktide.streaming.runner import MicroBatch, Run


class ClickFeed:
    """A ``stream`` of parsed click lines, with a ``quarantine`` output table for invalid records."""

    def __init__(self, run: Run, lines: DataFrame):
        self.stream = parsing.parse_clicks(lines.drop("received_at"))
        self.quarantine = AppendTable(
            run.output / "quarantine", parsing.filter_invalid_clicks(self.stream).schema
        )

    @classmethod
    def single(cls, run: Run, path: str) -> ClickFeed:
        return cls(run, run.stream(WEB_LINES, path))

    @classmethod
    def merged(cls, run: Run, *, web: str, mobile: str) -> ClickFeed:
        """Union the web and mobile feeds, recording each line's source in the ``feed`` column."""
        return cls(
            run,
            parsing.union_feeds(
                web=run.stream(WEB_LINES, web), mobile=run.stream(MOBILE_LINES, mobile)
            ),
        )

    def views(self, batch: MicroBatch, *, strict: bool = False) -> DataFrame:
        """Quarantine a batch's invalid lines and return its views. With ``strict``, an invalid line fails the batch."""
        if not strict:
            self.quarantine.append(
                parsing.filter_invalid_clicks(batch.cache(batch.rows)), batch.id
            )
        return parsing.filter_valid_clicks(batch.rows, strict=strict)
