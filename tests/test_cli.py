"""Test the command-line interface."""

import pytest

from clicktide import cli
from clicktide.jobs import JOBS
from clicktide.sinks.tables import read_table
from tests.support import to_multiset, write_input_rows


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_every_job_prints_help(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([name, "--help"])
        assert exc_info.value.code == 0
        assert f"usage: clicktide {name}" in capsys.readouterr().out


def test_streaming_job_accepts_options_and_custom_function(spark, tmp_path):
    for ts_ms in (1, 4):
        views_path = write_input_rows(
            tmp_path / "views", [("u", "/", ts_ms)], first_seq=ts_ms
        )
    cli.main(
        f"user_window_presence --views {views_path} --output {tmp_path}/output --checkpoint {tmp_path}/checkpoint "
        "--size-ms 5 --slide-ms 5 --compute clicktide.operators.windows:mean_time --max-files-per-trigger 1".split()
    )
    table_path = tmp_path / "output" / "user_windows"
    assert to_multiset(read_table(spark, str(table_path))) == to_multiset(
        [("u", 0, 5, 4, 2)]
    )
    assert len(list(table_path.glob("batch=*"))) == 2
