"""Check that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import json
import random
import time
from collections import Counter
from unittest import mock

import pytest

from tests.awkward_data import EdgeCaseTables
from tests.support import (
    time_ago,
    assert_matches_sql,
    incoming,
    keyed,
    land,
    make_message,
    collect_records,
    make_response,
    crash_before_write_to,
    make_tick,
)
from tickspark.files import Location
from tickspark.jobs import JOBS
from tickspark.operators.messages import decode
from tickspark.settings import METRICS_TOPIC, PROCESSED_TOPIC, RAW_TOPIC
from tickspark.sources.hot_store import TickTable
from tickspark.sources.tables import stream_table
from tickspark.sources.topics import FolderTopics, open_topics
from tickspark.streaming.consumer import (
    Consumer,
    start_deduplicated_stream,
    consumer_enrich_stream,
    run_consumer,
)
from tickspark.streaming.live_tables import stream_alert_episodes, stream_tick_dedup
from tickspark.streaming.producer import (
    markets_producer_stream,
    run_producer,
    start_producer,
)
from tickspark.streaming.runner import wait_for


@pytest.mark.parametrize(
    ("name", "table", "stopped_output"),
    [
        ("markets_producer_stream", "feed_responses", METRICS_TOPIC),
        ("producer_to_consumer_stream", "feed_responses", "handled_positions"),
        ("consumer_enrich_stream", "topic_messages", "quarantine"),
        ("stream_consumer_stats", "topic_messages", "handled_positions"),
        ("stream_price_alerts", "topic_messages", "alerts"),
        ("stream_hourly_rollup", "topic_messages", "handled_positions"),
        ("stream_tick_dedup", "price_ticks", "price_ticks_quarantine"),
        ("stream_latest_prices", "price_ticks", "latest_prices"),
        ("stream_alert_episodes", "price_ticks", "episodes"),
    ],
)
def test_result_matches_sql_across_batches_crashes_and_replays(
    spark, tmp_path, name, table, stopped_output
):
    rows = getattr(EdgeCaseTables(seed=2), table)()
    random.Random(0).shuffle(rows)
    if name == "stream_tick_dedup":
        rows.sort(key=lambda row: row["tick_id"])
    batch_size = len(rows) // 3

    def land_and_run(*batches):
        for batch in batches:
            land(tmp_path / "in", **{table: batch})
        with mock.patch(
            "tickspark.sources.tables.MAX_FILES_PER_BATCH",
            1 if table != "feed_responses" else 100,
        ):
            return JOBS[name](spark, str(tmp_path / "in"), output=str(tmp_path / "out"))

    land_and_run(rows[:batch_size])
    # Simulate a crash after a batch is written but before Spark commits it to the checkpoint.
    for commit_file in tmp_path.glob("out/**/_checkpoint/commits/*"):
        commit_file.unlink()
    land_and_run()
    with crash_before_write_to(stopped_output):
        land_and_run(rows[batch_size : 2 * batch_size])
    assert_matches_sql(land_and_run([], rows[2 * batch_size :]), name, tmp_path / "in")


def test_consumer_routes_messages_to_correct_outputs(spark, tmp_path):
    messages = [
        make_message(
            1,
            '{"symbol": "AAA", "current_price_usd": 2, "price_change_percentage_24h": -1234.125}',
        ),
        make_message(2, '{"current_price_usd": 2, "price_change_percentage_24h": 10}'),
        make_message(3, '{"current_price_usd": 0, "price_change_percentage_24h": 50}'),
        make_message(4, "[]"),
        make_message(5, "{}", PROCESSED_TOPIC),
        make_message(6, "{}", "not subscribed"),
    ]
    consumer_enrich_stream(
        spark,
        land(tmp_path / "in", topic_messages=messages * 2),
        output=str(tmp_path / "out"),
        group="mine",
    )
    consumer = Consumer(Location(spark, tmp_path / "out"))
    assert keyed(consumer.enriched.read(), "symbol", "consumer_group") == {
        "AAA": "mine",
        "UNKNOWN": "mine",
    }
    assert keyed(consumer.alerts.read(), "message_offset", "alert_text") == {
        1: "ALERT: AAA has -1234.12% price change in 24h"
    }
    assert keyed(consumer.quarantine.read(), "message_value", "reason") == {
        messages[2]["message_value"]: "missing_price",
        "[]": "invalid_format",
    }
    assert keyed(consumer.passed_through.read(), "message_offset", "message_value") == {
        5: "{}"
    }
    assert consumer.counters.read().first()[:4] == (3, 1, 1, 75.0)


def test_each_additional_batch_writer_adds_one_spark_job(spark, tmp_path):
    data_dir = land(
        tmp_path / "in",
        topic_messages=[make_message(offset, "{}") for offset in range(2000)],
    )

    def write_batch(batch_df, _batch_id):
        batch_df.write.format("noop").mode("append").save()

    def count_spark_jobs(num_writers):
        stream = stream_table(spark, data_dir, "topic_messages")
        folder = Location(spark, tmp_path / f"out-{num_writers}")
        query = start_deduplicated_stream(
            stream, decode, [write_batch] * num_writers, folder, None
        )
        wait_for(query)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId))

    assert count_spark_jobs(5) - count_spark_jobs(1) == 4


def test_consumer_deduplicates_redelivered_messages_with_null_fields(spark, tmp_path):
    valid_payload = '{"current_price_usd": 2, "price_change_percentage_24h": 11}'
    edge_cases = [
        make_message(1, valid_payload, message_key=None),
        make_message(None, valid_payload),
        make_message(2, None),
        make_message(3, ""),
    ]
    for batch in (
        [],
        edge_cases * 2,
        [
            *edge_cases,
            make_message(4, valid_payload),
            make_message(5, valid_payload, None),
        ],
        edge_cases,
    ):
        data_dir = land(tmp_path / "in", topic_messages=batch)
        enriched_df = consumer_enrich_stream(
            spark, data_dir, output=str(tmp_path / "out")
        )
    consumer = Consumer(Location(spark, tmp_path / "out"))
    assert keyed(enriched_df, "message_offset", "message_key") == {
        1: None,
        None: "AAA",
        4: "AAA",
    }
    assert keyed(consumer.alerts.read(), "message_offset", "symbol") == dict.fromkeys(
        (1, None, 4), "UNKNOWN"
    )
    assert keyed(consumer.quarantine.read(), "message_offset", "message_value") == {
        2: None,
        3: "",
    }
    assert consumer.counters.read().first()[:3] == (3, 0, 2)


def test_producer_emits_metrics_for_each_non_empty_cycle(spark, tmp_path):
    bodies = ['[{"symbol": "a"}, {}]', "[]", "[{", '[{"symbol": "b"}]']
    responses = [
        make_response(response_id, body, "markets")
        for response_id, body in enumerate(bodies)
    ]
    markets_producer_stream(
        spark,
        land(tmp_path / "in", feed_responses=responses),
        output=str(tmp_path / "out"),
    )
    metrics = collect_records(
        open_topics(Location(spark, tmp_path / "out"))
        .read(METRICS_TOPIC)
        .orderBy("message_offset")
    )
    metric_names = (
        "iteration",
        "records_fetched",
        "records_sent",
        "records_failed",
        "success_rate",
    )
    assert [
        tuple(map(json.loads(row["message_value"]).get, metric_names))
        for row in metrics
    ] == [(0, 2, 2, 0, 100), (3, 1, 1, 0, 100)]
    assert {(row["message_key"], row["partition_id"]) for row in metrics} == {
        ("producer_metrics", 0)
    }


def test_cycle_metrics_include_failed_sends_and_fetch_time(spark, tmp_path):
    body = json.dumps([{"symbol": "a"}, {"symbol": "b", "name": "long" * 2000}])
    data_dir = land(tmp_path / "in", feed_responses=[make_response(1, body, "markets")])
    topics = FolderTopics(Location(spark, tmp_path / "out"), max_message_bytes=5000)
    wait_for(
        start_producer(
            stream_table(spark, data_dir, "feed_responses"), topics, topics.root, None
        )
    )
    metrics = json.loads(topics.read(METRICS_TOPIC).first().message_value)
    assert (
        metrics["records_sent"],
        metrics["records_failed"],
        metrics["success_rate"],
    ) == (1, 1, 50)
    assert metrics["fetch_time_seconds"] > 0 and topics.read(RAW_TOPIC).count() == 1


def test_every_raw_message_is_enriched_or_dead_lettered(spark, tmp_path):
    # Synthetic payloads that try to escape the decoder's JSON envelope or contain duplicate keys and wrong types.
    payloads = [
        '{"current_price_usd":1}],"x":[1',
        '{"current_price_usd":2,"total_volume_usd":"n/a","a":1,"a":2}',
        '{"name":{"a":1,"a":2},"current_price_usd":3}',
    ]
    data_dir = land(
        tmp_path,
        topic_messages=[
            make_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ],
    )
    assert keyed(
        consumer_enrich_stream(spark, data_dir), "message_offset", "current_price_usd"
    ) == {1: 2, 2: 3}
    assert keyed(
        JOBS["message_dead_letters"](spark, data_dir), "message_offset", "reason"
    ) == {0: "invalid_format"}


def test_restarted_consumer_processes_new_messages_from_all_producers(spark, tmp_path):
    for record_id in (1, 2):
        data_dir = land(
            tmp_path / "in",
            incoming_ticks=[incoming(record_id, "a", price_change_percentage_24h=11.0)],
            feed_responses=[
                make_response(
                    record_id, '[{"symbol": "a", "current_price": 1}]', "markets"
                )
            ],
            coin_responses=[make_response(record_id, "{}")],
        )
        totals_df = JOBS["all_producers_to_consumer"](
            spark, data_dir, output=str(tmp_path / "out")
        )
    expected = [
        ("bulk", "A", 2, 2, 0, 0),
        ("scheduled", "a", 2, 2, 0, 2),
        ("single", "", 2, 0, 2, 0),
    ]
    assert sorted(map(tuple, totals_df.collect())) == expected


def test_deduplication_keeps_first_arrival_regardless_of_tick_id(spark, tmp_path):
    weeks_ago = time_ago(days=40)
    for batch in (
        [make_tick(9, at=weeks_ago, price=9.0), make_tick(5, None)],
        [make_tick(7)],
        [make_tick(1, at=weeks_ago), make_tick(2, "B", weeks_ago)],
    ):
        stored_df = stream_tick_dedup(
            spark,
            land(tmp_path / "in", price_ticks=batch),
            output=str(tmp_path / "out"),
        )
    assert keyed(stored_df, "tick_id", "current_price_usd") == {9: 9.0, 7: 1.0, 2: 1.0}
    quarantine = TickTable(Location(spark, tmp_path / "out")).quarantine
    assert keyed(quarantine.read(), "tick_id", "reasons") == {5: ["missing_symbol"]}


def test_late_tick_merges_episodes_across_weekly_partitions(spark, tmp_path):
    def update_episodes(*hours_ago):
        ticks = [
            make_tick(
                hours, at=time_ago(hours=hours), price_change_percentage_24h=-hours
            )
            for hours in hours_ago
        ]
        return stream_alert_episodes(
            spark,
            land(tmp_path / "in", price_ticks=ticks),
            output=str(tmp_path / "out"),
        )

    assert update_episodes(69, 63).count() == 2
    (episode,) = collect_records(update_episodes(64))
    assert list(episode.values()) == [
        "AAA",
        time_ago(hours=69),
        time_ago(hours=63),
        3,
        69.0,
    ]


def test_running_producer_and_consumer_process_new_responses(spark, tmp_path):
    def land_response(response_id):
        return land(
            tmp_path / "in",
            feed_responses=[
                make_response(
                    response_id, '[{"symbol": "a", "current_price": 1}]', "markets"
                )
            ],
        )

    data_dir = land(tmp_path / "in", feed_responses=[])
    queries = []
    with (
        mock.patch("tickspark.streaming.consumer.wait_for", queries.append),
        mock.patch("tickspark.streaming.producer.wait_for", queries.append),
    ):
        run_consumer(
            spark,
            "",
            output=f"{tmp_path}/consumer",
            producer_output=f"{tmp_path}/out",
            every_seconds=0.2,
        )
        run_producer(spark, data_dir, output=f"{tmp_path}/out", every_seconds=0.2)
    consumer = Consumer(Location(spark, tmp_path / "consumer"))
    try:
        for response_count in (1, 2):
            land_response(response_count)
            deadline = time.monotonic() + 120
            while (
                consumer.enriched.read().count() < response_count
                and time.monotonic() < deadline
            ):
                time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()
    assert Counter(row.response_id for row in consumer.enriched.read().collect()) == {
        1: 1,
        2: 1,
    }
