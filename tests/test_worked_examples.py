"""Small test cases with hand-calculated results, independent of the reference SQL."""

import json
from datetime import date, timedelta

import pytest

from tests.support import (
    NOW,
    time_ago,
    assert_same_rows,
    incoming,
    land,
    make_message,
    collect_records,
    make_response,
    run_job,
    make_tick,
)
from tickspark.plans import history, reports
from tickspark.settings import RAW_TOPIC

TODAY = date(2025, 1, 15)
YESTERDAY = date(2025, 1, 14)
CAP = "market_cap_usd"
VOLUME = "total_volume_usd"
CHANGE = "price_change_percentage_24h"
SETTINGS = {
    "settings_id": "default",
    "data_retention_days": 30,
    "price_change_24h_percent": 10.0,
    "volume_spike_multiplier": 5.0,
    "market_cap_change_percent": 15.0,
    "supported_coins": [" aaa-coin ", "never"],
}


def make_attempt(attempt_id, task, try_number, state, duration_seconds):
    timestamps = {
        "run_timestamp": NOW,
        "started_at": NOW,
        "ended_at": NOW + timedelta(seconds=duration_seconds),
    }
    return {
        "attempt_id": attempt_id,
        "run_id": 1,
        "task": task,
        "try_number": try_number,
        "state": state,
        **timestamps,
    }


def make_send_record(send_id, outcome):
    cycle_key = {"cycle_id": 1, "producer_id": "p", "topic": RAW_TOPIC}
    return {
        "send_id": send_id,
        **cycle_key,
        "sent_at": time_ago(seconds=-send_id),
        "outcome": outcome,
    }


def make_offset_commit(commit_id, next_offset):
    commit_key = {"consumer_group": "g", "topic": RAW_TOPIC, "partition_id": 0}
    return {
        "commit_id": commit_id,
        **commit_key,
        "next_offset": next_offset,
        "committed_at": NOW,
    }


def make_object_metadata(key, size_bytes, age_days):
    return {
        "object_key": key,
        "size_bytes": size_bytes,
        "last_modified": time_ago(days=age_days),
        "etag": "e",
    }


def make_price_message(offset, symbol, price):
    fields = {
        "symbol": symbol,
        "fetch_timestamp": NOW.isoformat(),
        "data_source": "main_detail",
    }
    return make_message(offset, json.dumps({**fields, "current_price_usd": price}))


def make_quote(tick_id, coin_id, days_ago, price, market_cap):
    return make_tick(
        tick_id,
        coin_id.upper(),
        time_ago(days=days_ago),
        price,
        coin_id=coin_id,
        market_cap_usd=market_cap,
    )


def make_sentiment_response(response_id, value, fetch_timestamp):
    body = json.dumps({"data": [{"value": value, "value_classification": "Fear"}]})
    return make_response(
        response_id, body, "fear_greed", fetch_timestamp=fetch_timestamp
    )


ATTEMPTS = [
    make_attempt(1, "fetch", 1, "failed", 9),
    make_attempt(2, "fetch", 2, "success", 4),
    make_attempt(3, "store", 4, "failed", 1),
]
SENDS = [
    make_send_record(0, "sent"),
    make_send_record(0, "sent"),
    make_send_record(1, "timeout"),
    make_send_record(2, None),
    make_send_record(3, "broker_error"),
]
COMMITS = [
    make_offset_commit(1, 10),
    make_offset_commit(2, 10),
    make_offset_commit(3, 4),
]
MESSAGE_LOG = [
    make_message(2, "{}"),
    make_message(5, "{}", message_timestamp=time_ago(seconds=30)),
    make_message(9, "{}"),
    make_message(9, "{}"),
]
OBJECTS = [
    make_object_metadata("raw-data/a.JSON", 2**20, 1),
    make_object_metadata("processed-data/a.JSON", 2**19, 2),
    make_object_metadata("raw-data/b.json", 0, 400),
    make_object_metadata("tick-data/c.snappy.parquet", 7, 90),
]
SERIES = [
    make_tick(-hours, at=time_ago(hours=hours), price=price)
    for hours, price in ((24, 8), (2, 10), (1, 5), (0, 6))
]
PRICE_MOVES = [
    make_tick(1, "UP", **{CHANGE: 12.0, CAP: 10**9}),
    make_tick(2, "DOWN", **{CHANGE: -20.0, CAP: 5}),
    make_tick(3, "FLAT", **{CHANGE: 0.0}),
]

EXAMPLES = {
    "api_call_rates": (
        {
            "coin_responses": [make_response(n, None) for n in range(100)],
            "feed_responses": [
                make_response(1, None, http_status=429),
                make_response(2, None, fetch_timestamp=time_ago(minutes=-1)),
            ],
        },
        [(NOW, 102, 1, 101, 1)],
    ),
    "arrival_delays": (
        {
            "price_ticks": [
                make_tick(n, at=time_ago(seconds=n), batch_timestamp=NOW)
                for n in (-1, 300, 301, 86_400)
            ]
        },
        [("main_detail", TODAY, 4, 2, 1, 1, 86_400.0)],
    ),
    "source_disagreements": (
        {
            "price_ticks": [
                make_tick(1, price=4.0),
                make_tick(2, price=9.0),
                make_tick(3, price=5.0, data_source="backup_feed"),
            ]
        },
        [("AAA", NOW, 2, "main_detail", 4.0, "backup_feed", 5.0, 25.0)],
    ),
    "commit_rewinds": (
        {"consumer_commits": COMMITS},
        [(3, "g", RAW_TOPIC, 0, 4, NOW, 10, 6)],
    ),
    "consumer_lag": (
        {"consumer_commits": COMMITS, "topic_messages": MESSAGE_LOG},
        [("g", RAW_TOPIC, 0, 4, NOW, 10, 6, 2, time_ago(seconds=30))],
    ),
    "topic_offsets": ({"topic_messages": MESSAGE_LOG}, [(RAW_TOPIC, 0, 2, 10, 3)]),
    "key_order_audit": (
        {"topic_messages": MESSAGE_LOG},
        [(RAW_TOPIC, "AAA", 3, 1, 1, 30.0, False)],
    ),
    "topic_store_reconciliation": (
        {
            "topic_messages": [
                make_price_message(1, "AAA", 1),
                make_price_message(2, "AAA", 2),
                make_price_message(3, "BBB", 1),
            ],
            "price_ticks": [make_tick(7), make_tick(8, price=2.0)],
        },
        [
            (0, 1, "AAA", NOW, "main_detail", 1.0, 7, 1.0, "matched"),
            (0, 2, "AAA", NOW, "main_detail", 2.0, 7, 1.0, "price_differs"),
            (0, 3, "BBB", NOW, "main_detail", 1.0, None, None, "missing"),
        ],
    ),
    "run_failure_alerts": (
        {"task_attempts": ATTEMPTS},
        [(1, "store", NOW, 4, time_ago(seconds=-1), 1, True)],
    ),
    "task_success_rates": (
        {"task_attempts": ATTEMPTS},
        [
            ("fetch", TODAY, 2, 1, 1, 1, 50.0, 4.0, 4.0),
            ("store", TODAY, 1, 0, 1, 1, 0.0, None, None),
        ],
    ),
    "producer_cycle_metrics": (
        {"send_log": SENDS},
        [("p", 1, RAW_TOPIC, 4, 1, 3, 25.0, NOW, 3.0)],
    ),
    "send_summary": ({"send_log": SENDS}, [(RAW_TOPIC, 4, 1, 3, 1, 1, 1)]),
    "bucket_metrics": (
        {"bucket_objects": OBJECTS},
        [(4, 3 * 2**19 + 7, 1.5, 2, 1, NOW)],
    ),
    "bucket_file_types": (
        {"bucket_objects": OBJECTS},
        [("json", 3, 3 * 2**19), ("parquet", 1, 7)],
    ),
    "bucket_lifecycle": (
        {"bucket_objects": OBJECTS},
        [
            ("STANDARD", 3, 3 * 2**19, time_ago(days=400), time_ago(days=1)),
            ("GLACIER", 1, 7, time_ago(days=90), time_ago(days=90)),
        ],
    ),
    "promotion_backlog": (
        {"bucket_objects": OBJECTS},
        [
            (
                "raw-data/a.JSON",
                "processed-data/a.JSON",
                "stale",
                2**20,
                time_ago(days=1),
            ),
            (
                "raw-data/b.json",
                "processed-data/b.json",
                "missing",
                0,
                time_ago(days=400),
            ),
        ],
    ),
    "data_freshness": (
        {
            "price_ticks": [
                make_tick(1, at=time_ago(hours=1)),
                make_tick(2, at=time_ago(hours=-1)),
                make_tick(3, "BBB", None),
            ]
        },
        [("AAA", time_ago(hours=1), 3600.0, False, 1), ("BBB", None, None, True, 0)],
    ),
    "fetch_gaps": (
        {"price_ticks": SERIES},
        [("AAA", time_ago(hours=24), time_ago(hours=2), 79_200.0, 263)],
    ),
    "coin_fetch_coverage": (
        {
            "job_settings": [SETTINGS],
            "coin_responses": [
                make_response(1, '{"a": 1}'),
                make_response(2, "{}"),
                make_response(3, None, http_status=429),
            ],
        },
        [("aaa-coin", True, 3, 1, 1, 1, NOW), ("never", True, 0, 0, 0, 0, None)],
    ),
    "source_failover": (
        {
            "price_ticks": [
                make_tick(1, price=0.0),
                make_tick(2, data_source=None),
                make_tick(3, price=3.0, data_source="backup_feed"),
            ]
        },
        [("AAA", NOW, 3, "backup_feed", 3.0, True, 2)],
    ),
    "daily_candles": (
        {"price_ticks": SERIES},
        [
            ("AAA", YESTERDAY, 8.0, 8.0, 8.0, 8.0, 1, None),
            ("AAA", TODAY, 10.0, 10.0, 5.0, 6.0, 3, -25.0),
        ],
    ),
    "max_drawdown": (
        {"price_ticks": SERIES},
        [("AAA", 50.0, 10.0, time_ago(hours=2), 5.0, time_ago(hours=1))],
    ),
    "daily_price_summary": (
        {"price_ticks": SERIES},
        [
            ("AAA", 2025, 1, 14, 8.0, 8.0, 8.0, None, 1),
            ("AAA", 2025, 1, 15, 7.0, 5.0, 10.0, None, 3),
        ],
    ),
    "price_volatility": (
        {"price_ticks": [make_tick(n, price=n) for n in (2, 4, 6)]},
        [("AAA", 4.0, 2.0, 50.0)],
    ),
    "top_gainers_losers": (
        {"price_ticks": PRICE_MOVES},
        [
            ("gainer", 1, "UP", None, 1.0, 12.0, NOW),
            ("loser", 1, "DOWN", None, 1.0, -20.0, NOW),
        ],
    ),
    "largest_moves_of_day": (
        {"price_ticks": PRICE_MOVES},
        [
            (1, 2, "DOWN", None, 1.0, -20.0),
            (2, 1, "UP", None, 1.0, 12.0),
            (3, 3, "FLAT", None, 1.0, 0.0),
        ],
    ),
    "cap_distribution_of_day": (
        {"price_ticks": PRICE_MOVES},
        [("Small Cap", 1, 5), ("Mid Cap", 1, 10**9), ("Large Cap", 1, None)],
    ),
    "threshold_alerts": (
        {
            "price_ticks": [
                *PRICE_MOVES,
                make_tick(4, **{CHANGE: 10.0}),
                make_tick(5, price=0.0, **{CHANGE: 50.0}),
            ],
            "job_settings": [SETTINGS],
        },
        [
            (1, "price_move", "UP", NOW, 12.0, 10.0),
            (2, "price_move", "DOWN", NOW, -20.0, 10.0),
        ],
    ),
    "volume_spike_alerts": (
        {
            "price_ticks": [
                make_tick(n, **{VOLUME: 60 if n == 12 else 10}) for n in range(14)
            ],
            "job_settings": [SETTINGS],
        },
        [(12, "AAA", NOW, 60, 10.0, 6.0)],
    ),
    "sparkline_summary": (
        {
            "price_ticks": [
                make_tick(1, sparkline_7d=[2.0, None, 0.0, 6.0, 1.0]),
                make_tick(2, sparkline_7d=[None]),
            ]
        },
        [(1, "AAA", 3, 1.0, 6.0, 3.0, -50.0, 200.0)],
    ),
    "cap_tier_migrations": (
        {
            "price_ticks": [
                make_quote(1, "a", 1, 1.0, 10**6 - 1),
                make_quote(2, "a", 0, 1.0, 10**6),
            ]
        },
        [("A", TODAY, YESTERDAY, "nano", "micro", 10**6, "up")],
    ),
    "sentiment_and_moves": (
        {
            "price_ticks": PRICE_MOVES[:2],
            "feed_responses": [
                make_sentiment_response(1, "20", time_ago(hours=1)),
                make_sentiment_response(2, 77, NOW),
            ],
        },
        [(TODAY, 2, 1, 1, -4.0, 20, "Fear")],
    ),
    "trending_follow_through": (
        {
            "price_ticks": [
                make_quote(n, "a", days, n + 1, 1)
                for n, days in enumerate((9, 5, 0.5, 0, -0.01))
            ],
            "feed_responses": [
                make_response(
                    1,
                    '{"coins": [{"item": {"id": "a"}}]}',
                    "trending",
                    fetch_timestamp=time_ago(days=1),
                )
            ],
        },
        [("a", YESTERDAY, 1, time_ago(days=1), 2.0, 4.0, 100.0)],
    ),
    "sparkline_backfill": (
        {
            "price_ticks": [
                make_tick(
                    1, at=time_ago(hours=1), price=5.0, sparkline_7d=[1.0, 2.0, 3.0]
                ),
                make_tick(2, price=None, sparkline_7d=[None, 7.0, 8.0, 9.0]),
            ]
        },
        [
            ("AAA", time_ago(hours=3), 1.0, "sparkline", 1),
            ("AAA", time_ago(hours=2), 7.0, "sparkline", 2),
            ("AAA", time_ago(hours=1), 5.0, "tick", 1),
            ("AAA", NOW, 9.0, "sparkline", 2),
        ],
    ),
    "market_cap_index": (
        {
            "price_ticks": [
                *(make_quote(1, "a", 1, price, 300) for price in (1.0, 3.0)),
                *(make_quote(2, "a", 0, price, 1) for price in (3.0, 3.0, 30.0)),
                *(
                    make_quote(3, "b", 1, 10.0, 100),
                    make_quote(4, "b", 0, 5.0, 1),
                    make_quote(5, "listed", 0, 9.0, 10**9),
                ),
            ]
        },
        [(YESTERDAY, 0, 0.0, 1000.0), (TODAY, 2, 25.0, 1250.0)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_calculated_result(spark, tmp_path, name):
    tables, expected = EXAMPLES[name]
    result = run_job(spark, name, land(tmp_path, **tables))
    assert_same_rows(
        collect_records(result),
        [dict(zip(result.columns, row, strict=True)) for row in expected],
    )


def test_dashboard_table_includes_coin_and_run_details(spark, tmp_path):
    coin = {"name": "Aaa", "current_price_usd": 2.0, CHANGE: -3.0, "market_cap_rank": 7}
    counts = {"messages_sent": 10, "records_stored": 9, "records_uploaded": 8}
    run = {"metric_id": 1, "run_timestamp": NOW, **counts}
    data_dir = land(
        tmp_path / "in",
        price_ticks=[{**make_tick(1), **coin}],
        market_overviews=[],
        run_metrics=[run],
    )
    summary_df = reports.dashboard_refresh(
        spark, data_dir, output=str(tmp_path / "out")
    )
    panels = {
        row["panel"]: row
        for row in collect_records(spark.read.parquet(*summary_df.inputFiles()))
    }
    for panel, expected_fields in {
        "top_ranked": coin,
        "top_movers": coin,
        "timeline": counts,
        "success_rate": counts,
    }.items():
        assert expected_fields.items() <= panels[panel].items()
    assert (panels["success_rate"]["panel_value"], panels["success_rate"]["band"]) == (
        80.0,
        "yellow",
    )


def test_late_records_split_and_backdate_coin_versions_idempotently(spark, tmp_path):
    def make_late_record(record_id, days_ago, symbol):
        return incoming(
            record_id,
            symbol,
            time_ago(days=days_ago).isoformat(),
            coin_id="a",
            name="A",
        )

    ticks = [
        make_tick(days, " old", time_ago(days=days), coin_id="a", name="A")
        for days in (1, 3)
    ]
    land(
        tmp_path / "in", price_ticks=[*ticks, make_tick(9, "B", coin_id="b", name="B")]
    )
    for batch in (
        [make_late_record(1, 5, "OLD"), make_late_record(2, 3, "IGNORED")],
        [make_late_record(3, 2, "new")],
        [],
    ):
        data_dir = land(tmp_path / "in", incoming_ticks=batch)
        versions_df = history.coin_master_history(
            spark, data_dir, output=str(tmp_path / "out")
        )
    assert sorted(tuple(row.values()) for row in collect_records(versions_df)) == [
        ("a", 1, "OLD", "A", time_ago(days=5), time_ago(days=2), 2),
        ("a", 2, "NEW", "A", time_ago(days=2), time_ago(days=1), 1),
        ("a", 3, "OLD", "A", time_ago(days=1), None, 1),
        ("b", 1, "B", "B", NOW, None, 1),
    ]
