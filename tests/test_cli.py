"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from beaconry.cli import build_parser, main
from tests.support import at, beacon, heartbeat, write_inputs


def test_commands_run_end_to_end(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("beaconry.cli.open_session", lambda master: spark)
    data_dir = write_inputs(
        tmp_path / "in", positions=[beacon(at(0))], statuses=[heartbeat(at(0))]
    )
    path_args = ["--data", data_dir, "--store", str(tmp_path / "store")]
    for command in (
        "ingest",
        "--as-of 2025-05-06 refresh rollups_5m",
        "--as-of 2025-05-06 backfill positions_5m --last 1d --end 2025-05-06 --step 1d",
        "show positions_sender_1d",
        "obsolete",
    ):
        main([*path_args, *command.split()])
    main([*path_args, "sql", "SELECT aircraft_type_name(aircraft_type) FROM positions"])
    stdout = capsys.readouterr().out
    assert "FLR000001" in stdout and "(MOTOR)GLIDER" in stdout
    assert stdout.count("/store/positions_5m/data-") == 1


@pytest.mark.parametrize(
    "command",
    [
        "refresh nonsense",
        "table nonsense",
        "events --interval 0d",
        "ranking --start soon",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--data", "in", "--store", "out", *command.split()])
