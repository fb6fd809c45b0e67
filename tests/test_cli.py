from datetime import UTC, date, datetime
from unittest import mock

import pytest

from tests.support import NOW, keyed, land, make_tick
from tickspark import cli
from tickspark.jobs import JOBS


def parse_cli_args(*args):
    return cli.build_parser().parse_args(args)


def test_help_lists_every_job():
    assert all(name in cli.build_parser().format_help() for name in JOBS)


def test_option_types_match_job_parameter_types():
    assert (
        parse_cli_args("price_history", "in", "--symbol", "aaa", "--hours", "6").hours
        == 6
    )
    assert (
        parse_cli_args("market_summary", "in", "--now", "2025-01-15T19:00:00+01:00").now
        == NOW
    )
    assert (
        parse_cli_args("market_summary", "in", "--now", "2025-01-15T18:00").now == NOW
    )
    assert parse_cli_args(
        "volatility_forecast", "in", "--first-day", "2025-01-02"
    ).first_day == date(2025, 1, 2)
    assert parse_cli_args("run_producer", "in", "--output", "out").every_seconds == 300
    assert parse_cli_args("tick_publish", "in").keep_key_order
    assert not parse_cli_args(
        "scheduled_ingest_run", "in", "--no-keep-key-order"
    ).keep_key_order


def test_now_option_defaults_to_current_time():
    assert (
        abs(
            parse_cli_args("market_summary", "in").now - datetime.now(UTC)
        ).total_seconds()
        < 60
    )


def test_long_running_job_requires_output():
    with pytest.raises(SystemExit):
        parse_cli_args("run_consumer", "in")


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (["--symbols", "bbb", "nope"], {"BBB": 2}),
        (["--symbols"], {"AAA": 1, "BBB": 2}),
        ([], {"AAA": 1, "BBB": 2}),
    ],
)
def test_save_option_writes_result_to_parquet(spark, tmp_path, options, expected):
    data_dir = land(tmp_path / "in", price_ticks=[make_tick(1), make_tick(2, "BBB")])
    output_dir = str(tmp_path / "out")
    with mock.patch.object(cli, "build_session", return_value=spark), mock.patch(
        "signal.signal"
    ):
        assert (
            cli.main(
                ["latest_prices_for_symbols", data_dir, "--save", output_dir, *options]
            )
            == 0
        )
    assert keyed(spark.read.parquet(output_dir), "symbol", "tick_id") == expected
