"""Tests for publishing, scheduled ingestion, and batch reads of the message log."""

import json
from collections import defaultdict
from unittest import mock

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from tests.support import (
    NOW,
    time_ago,
    simulate_previous_run,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    create_df,
    incoming,
    keyed,
    land,
    make_message,
    collect_records,
    make_response,
    stopping_at,
    crash_before_write_to,
)
from tickspark.files import Location
from tickspark.operators.messages import build_scheduled_messages
from tickspark.plans import ingest, replay, scheduled
from tickspark.settings import RAW_TOPIC
from tickspark.sources.hot_store import HotStore, TickTable
from tickspark.sources.lake import Lake
from tickspark.sources.tables import read_table, read_ticks
from tickspark.sources.topics import (
    FolderTopics,
    KafkaTopics,
    from_kafka_records,
    to_kafka_records,
)
from tickspark.sources.versioned import VersionedTable


def make_coin_payload(symbol, price):
    return json.dumps(
        {"symbol": symbol, "market_data": {"current_price": {"usd": price}}}
    )


def test_published_messages_preserve_source_records(spark, awkward_dir):
    published = {
        row["record_id"]: row
        for row in collect_records(ingest.tick_publish(spark, awkward_dir))
    }
    source_records = collect_records(
        read_table(spark, awkward_dir, "incoming_ticks")
        .withColumnRenamed("coin_id", "id")
        .drop("run_id")
    )
    assert len(published) == len(source_records)
    partitions_by_key = defaultdict(set)
    for record in source_records:
        row = published[record.pop("record_id")]
        published_at = f"{record.pop('batch_timestamp'):%Y-%m-%dT%H:%M:%S.%fZ}"
        metadata = {
            "publish_timestamp": published_at,
            "publish_source": "scheduled_run",
            "publish_version": "1.0",
        }
        assert json.loads(row["message_value"]) == {**record, **metadata}
        assert row["message_key"] == {None: "unknown", "": None}.get(
            record["symbol"], record["symbol"]
        )
        assert list(row.values())[-3:] == [
            record["symbol"],
            record["name"],
            record["current_price_usd"],
        ]
        partitions_by_key[row["message_key"]].add(row["partition_id"])
    assert partitions_by_key.pop(None) == {0, 1, 2}
    assert all(len(partition_ids) == 1 for partition_ids in partitions_by_key.values())


@pytest.mark.parametrize("last_id", [40, 2**62])
def test_publish_assigns_offsets_in_record_order_and_skips_published_records(
    spark, tmp_path, last_id
):
    topics = FolderTopics(Location(spark, tmp_path))

    def publish(*record_ids):
        messages_df = build_scheduled_messages(
            create_df(spark, "incoming_ticks", map(incoming, record_ids)), "record_id"
        )
        return topics.publish(RAW_TOPIC, "a_producer", messages_df)

    counts = [
        publish(7, -3, 5),
        publish(5, last_id, 7, 9),
        publish(9),
        publish(),
        publish(last_id + 1),
    ]
    assert counts == [3, 2, 0, 0, 1]
    ids_by_offset = keyed(topics.read(RAW_TOPIC), "message_offset", "record_id")
    assert ids_by_offset == dict(enumerate([-3, 5, 7, 9, last_id, last_id + 1]))


def test_publish_evaluates_each_message_once_per_attempt(spark, tmp_path):
    topics = FolderTopics(Location(spark, tmp_path))
    eval_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def track_evaluation(record_id):
        eval_count.add(1)
        return record_id

    for input_count, published_count in ((3, 3), (5, 2)):
        eval_count.value = 0
        ticks_df = create_df(spark, "incoming_ticks", map(incoming, range(input_count)))
        messages_df = build_scheduled_messages(
            ticks_df.withColumn("record_id", track_evaluation("record_id")), "record_id"
        )
        assert topics.publish(RAW_TOPIC, "a_producer", messages_df) == published_count
        assert eval_count.value == input_count
        assert messages_df.storageLevel == StorageLevel.NONE


def test_publish_assigns_offsets_to_duplicate_and_null_ids_but_skips_oversized_messages(
    spark, tmp_path
):
    topics = FolderTopics(Location(spark, tmp_path), max_message_bytes=5000)

    def publish(*ticks):
        return topics.publish(
            RAW_TOPIC,
            "feed",
            build_scheduled_messages(
                create_df(spark, "incoming_ticks", ticks), "record_id"
            ),
        )

    oversized = incoming(9, name="long" * 2000)
    edge_cases = [
        incoming(2, ""),
        incoming(1, None),
        incoming(2, ""),
        incoming(None),
        oversized,
    ]
    assert [
        publish(),
        publish(oversized),
        publish(*edge_cases),
        publish(*edge_cases, incoming(3)),
    ] == [0, 0, 4, 1]
    published_df = topics.read(RAW_TOPIC).select(
        "message_offset", "record_id", "message_key"
    )
    expected = [
        (0, None, "AAA"),
        (1, 1, "unknown"),
        (2, 2, None),
        (3, 2, None),
        (4, 3, "AAA"),
    ]
    assert sorted(map(tuple, published_df.collect())) == expected


def test_messages_convert_to_and_from_kafka_columns(spark):
    messages_df = build_scheduled_messages(
        create_df(spark, "incoming_ticks", map(incoming, (3, 1, 2))), "record_id"
    )
    kafka_rows = to_kafka_records(messages_df, "feed", keep_key_order=True).collect()
    assert [(row.key, row.headers[0].value) for row in kafka_rows] == [
        ("AAA", f"feed/{n}/0".encode()) for n in (1, 2, 3)
    ]

    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    received_df = spark.createDataFrame(
        [(b"AAA", "币".encode(), RAW_TOPIC, 0, 5, NOW)], schema
    )
    assert collect_records(from_kafka_records(received_df)) == [make_message(5, "币")]


@pytest.mark.parametrize(
    "step",
    [
        (FolderTopics, "publish"),
        (TickTable, "insert_judged"),
        (Lake, "append"),
        (HotStore, "clean_up"),
    ],
)
def test_scheduled_run_retry_after_crash_writes_no_duplicates(spark, tmp_path, step):
    responses = [
        make_response(1, make_coin_payload("aaa", 1.5)),
        make_response(2, make_coin_payload("aaa", 2.5)),
        make_response(3, make_coin_payload("bbb", -1)),
        make_response(
            4, make_coin_payload("old", 1), run_id=2, fetch_timestamp=time_ago(days=31)
        ),
        make_response(
            5,
            make_coin_payload("older", 1),
            run_id=3,
            fetch_timestamp=time_ago(days=91),
        ),
        make_response(6, None, run_id=4, http_status=None),
    ]
    data_dir = land(tmp_path / "in", coin_responses=responses)
    output = Location(spark, tmp_path / "out")
    with stopping_at(*step):
        scheduled.scheduled_ingest_run(spark, data_dir, output=str(output))
    land(
        tmp_path / "in",
        coin_responses=[make_response(7, make_coin_payload("new", 7), run_id=5)],
    )
    assert_matches_sql(
        scheduled.scheduled_ingest_run(spark, data_dir, output=str(output)),
        "scheduled_ingest_run",
        data_dir,
    )

    store = HotStore(output / "hot_store")
    published = {1: "AAA", 2: "AAA", 3: "BBB", 4: "OLD", 5: "OLDER", 7: "NEW"}
    assert (
        keyed(
            FolderTopics(output / "topics").read(RAW_TOPIC), "record_id", "message_key"
        )
        == published
    )
    unexpired = {1: "AAA", 2: "AAA", 3: "BBB", 7: "NEW"}
    assert (
        keyed(read_ticks(spark, str(output / "lake")), "tick_id", "symbol") == unexpired
    )
    assert keyed(store.prices.rows.read(), "symbol", "current_price_usd") == {
        "AAA": 1.5,
        "NEW": 7.0,
    }
    assert keyed(store.metrics.rows.read(), "metric_id", "records_stored") == {
        1: 2,
        2: 1,
        5: 1,
    }


def test_scheduled_ingest_processes_only_requested_run(spark, tmp_path):
    data_dir = land(
        tmp_path / "in",
        coin_responses=[
            make_response(run_id, make_coin_payload("aaa", run_id), run_id=run_id)
            for run_id in (1, 2)
        ],
    )
    for run_id, inserted_count in ((1, 1), (2, 0)):
        report_df = scheduled.scheduled_ingest_run(
            spark, data_dir, output=str(tmp_path / "out"), run_id=run_id
        )
        assert keyed(report_df, "run_id", "records_inserted") == {
            run_id: inserted_count
        }


def test_scheduled_start_skips_parsing_and_writes_until_new_data_arrives(
    spark, tmp_path
):
    responses = [
        make_response(
            run_id,
            make_coin_payload("aaa", 1),
            run_id=run_id,
            fetch_timestamp=time_ago(days=30, hours=run_id),
        )
        for run_id in (-1, 1)
    ]
    data_dir = land(tmp_path / "in", coin_responses=responses)
    output = tmp_path / "out"

    def run_scheduled_start(database):
        (row,) = collect_records(
            scheduled.scheduled_start(
                spark, data_dir, output=str(output), database=database
            )
        )
        return list(row.values())[1:]

    with simulate_previous_run():
        assert run_scheduled_start("first_session") == [
            2,
            2,
            1,
            1,
            1,
            time_ago(days=30, hours=-1),
        ]
    mtimes = get_file_mtimes(output)
    with mock.patch(
        "tickspark.operators.normalize.coin_ticks", side_effect=AssertionError
    ):
        assert run_scheduled_start("second_session") == [
            0,
            0,
            0,
            0,
            1,
            time_ago(days=30, hours=-1),
        ]
    assert get_file_mtimes(output) == mtimes
    land(
        tmp_path / "in",
        coin_responses=[make_response(5, make_coin_payload("late", 1), run_id=-1)],
    )
    assert run_scheduled_start("second_session")[2:5] == [0, 0, 2]


def test_consumer_recovers_from_crash_before_commit_and_skips_committed_messages(
    spark, awkward_dir, tmp_path
):
    with crash_before_write_to("commits"):
        replay.consumer_resume(spark, awkward_dir, output=str(tmp_path))
    backlog_df = replay.consumer_resume(spark, awkward_dir, output=str(tmp_path))
    assert_matches_sql(backlog_df, "consumer_resume", awkward_dir)
    for name, condition in (
        ("processed", "status = 'processed'"),
        ("failed", "status != 'processed'"),
    ):
        written_df = VersionedTable(
            Location(spark, tmp_path / name), replay.CONSUMED_MESSAGE_SCHEMA
        ).read()
        assert_same_rows(
            collect_records(written_df.select(backlog_df.columns)),
            collect_records(backlog_df.filter(condition)),
        )
    assert replay.consumer_resume(spark, awkward_dir, output=str(tmp_path)).isEmpty()


def test_partition_without_commit_starts_from_latest_offset(spark, tmp_path):
    def append_and_consume(*offsets):
        data_dir = land(
            tmp_path / "in",
            topic_messages=[make_message(offset, "{}") for offset in offsets],
            consumer_commits=[],
        )
        return keyed(
            replay.consumer_resume(spark, data_dir, output=str(tmp_path / "out")),
            "message_offset",
            "status",
        )

    assert append_and_consume(1, 2) == {}
    assert append_and_consume(2, 3) == {3: "missing_price"}


def test_replay_overwrites_table_and_validates_offset_reset(
    spark, awkward_dir, tmp_path
):
    replay.topic_replay(spark, awkward_dir, output=str(tmp_path))
    assert_matches_sql(
        replay.topic_replay(spark, awkward_dir, output=str(tmp_path)),
        "topic_replay",
        awkward_dir,
    )
    assert replay.topic_replay(
        spark, awkward_dir, output=str(tmp_path), reset="latest"
    ).isEmpty()
    with pytest.raises(ValueError, match="reset must be"):
        replay.topic_replay(spark, awkward_dir, reset="middle")
    with pytest.raises(ValueError, match="reset must be"):
        KafkaTopics(spark, "unused").stream([RAW_TOPIC], reset="middle")
