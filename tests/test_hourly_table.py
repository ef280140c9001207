"""Tests that the hourly table stores each view exactly once across appends, compactions and crashes."""

from clicktide.functions.event_time import HOUR_MS
from clicktide.sinks.hourly import HourlyTable
from clicktide.sources.feeds import VIEW_SCHEMA
from clicktide.storage import Location
from tests.support import to_multiset, make_df


def test_crash_after_each_rename_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    location = Location(spark, str(tmp_path))
    original_publish = Location.publish_as
    rows = [(seq, "u", "/", seq % 2 * HOUR_MS) for seq in range(4)]

    def publish_then_fail(self, target):
        original_publish(self, target)
        raise InterruptedError

    def retry_on_injected_failure(action):
        try:
            action(HourlyTable(location))
        except InterruptedError:
            assert (
                max(to_multiset(HourlyTable(location).read().select("seq")).values())
                == 1
            )
            retry_on_injected_failure(action)

    monkeypatch.setattr(Location, "publish_as", publish_then_fail)
    retry_on_injected_failure(
        lambda table: table.append(make_df(spark, VIEW_SCHEMA, rows[:2]), 0)
    )
    retry_on_injected_failure(
        lambda table: table.append(make_df(spark, VIEW_SCHEMA, rows[2:]), 1)
    )
    retry_on_injected_failure(lambda table: table.compact(100))
    result_df = HourlyTable(location).read()
    assert to_multiset(result_df.drop("hour_start_ms", "file_name")) == to_multiset(
        rows
    )
    assert len(result_df.inputFiles()) == 2
