"""Persisted top-N URL rankings per period, updated incrementally as counts increase."""

from pyspark.sql import DataFrame

from clicktide.operators import ranking
from clicktide.sinks.tables import KeyedTable
from clicktide.storage import Location


class StoredRanking:
    """A table of the top ``places`` URLs for each period, keyed by the time column ``per``."""

    def __init__(self, location: Location, schema: str, *, per: str, places: int):
        self.table = KeyedTable(location, schema, key=[per], time=per)
        self.per = per
        self.places = places

    def revise(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return the rankings for the periods with increased counts in ``updates_df``."""
        current_df = self.table.lookup(updates_df, before=batch_id)
        return self.table.upsert(
            ranking.update_top_urls(
                current_df, updates_df, per=self.per, places=self.places
            ),
            batch_id,
        )
