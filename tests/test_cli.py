from __future__ import annotations

import pytest

from epitally.catalog import jobs
from epitally.cli import main
from epitally.statements import load_statement
from epitally.streaming.totals import CountryBoard
from tests.support import assert_same_rows, connect


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(jobs())


def test_stream_processes_available_data_and_stops(spark, awkward_dir, target):
    main(["stream", "country-board", awkward_dir, target])
    expected = connect(awkward_dir).sql(load_statement("stream_country_board"))
    assert_same_rows(CountryBoard(spark, target).result(), expected)


def test_refresh_exits_with_reason_for_rejected_snapshot(spark, tmp_path, target):
    with pytest.raises(SystemExit, match="Snapshot 3 refused: no files"):
        main(["refresh", str(tmp_path), target, "--snapshot", "3"])
