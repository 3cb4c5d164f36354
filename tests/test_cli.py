"""Test the command-line interface."""

import re
from pathlib import Path

import pytest

from tests.helpers import add_file, make_message, minutes
from tripmetrics import cli
from tripmetrics.jobs import JOBS
from tripmetrics.stores.catalog import load


@pytest.fixture
def run(spark):
    return lambda command: cli.run_job(
        spark, cli.build_parser().parse_args(command.split())
    )


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_guide_lists_every_job():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)`", guide, re.MULTILINE) == list(JOBS)


def test_checkpointed_job_requires_output_dir(run, capsys):
    with pytest.raises(SystemExit):
        run("driver_window_job --data-dir somewhere")
    assert "required: --output-dir" in capsys.readouterr().err


def test_report_is_printed_or_saved(spark, awkward, out, monkeypatch, capsys):
    monkeypatch.setattr(cli, "create_session", lambda name: spark)
    cli.main(["metrics_vehicle_type", "--data-dir", awkward])
    assert "total_revenue" in capsys.readouterr().out
    cli.main(
        [
            "top_drivers_per_region",
            "--data-dir",
            awkward,
            "--output-dir",
            out,
            "--places",
            "2",
        ]
    )
    assert {
        row.place for row in load(spark, out, "top_drivers_per_region").collect()
    } == {1, 2}


def test_lookup_metric_and_list_keys_read_from_sink_cache(run, inbox, out):
    metrics = {
        "trip_count": 2,
        "avg_duration": 3.0,
        "total_distance": 4.0,
        "total_revenue": 5.0,
    }
    for i, driver_id in enumerate(["d1", "d2", "d2"]):
        message = make_message(
            i, "aggregated.driver", minutes(60 * i), {"driver_id": driver_id} | metrics
        )
        add_file(inbox, "aggregated_messages", [message])
    run(f"latest_store_merge --data-dir {inbox} --output-dir {out} --batch-limit 2")

    lookup_command = f"lookup_metric --data-dir {out} --entity driver --as-of 2025-04-01T00:00 --entity-id"
    assert run(f"{lookup_command} d2").collect() == [
        ("driver:d2", 200, 4, 3.0, 8.0, 10.0, None)
    ]
    assert run(f"{lookup_command} d1").collect() == [
        ("driver:d1", 404, None, None, None, None, None)
    ]
    keys_df = run(f"list_keys --data-dir {out} --entity d* --as-of 2025-03-31T12:00")
    assert sorted(keys_df.collect()) == [("d*", "driver:d1", 2), ("d*", "driver:d2", 2)]
