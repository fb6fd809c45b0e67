"""Tests for physical plan properties that determine how jobs scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import configured, physical_plan, run_job
from tickspark.jobs import JOBS
from tickspark.plans import analytics, monitoring, reports

REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__ in {m.__name__ for m in (analytics, monitoring, reports)}
]


@pytest.fixture
def plan_of(spark, data_root):
    def get_plan(name, run=False):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            result = run_job(spark, name, data_root / "sf0.001")
            if run:
                result.collect()
            return physical_plan(result).split("== Initial Plan ==")[0]

    return get_plan


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_plan_has_no_cross_join_python_udf_or_global_window(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|MapIn", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("latest_prices_for_symbols", "In(symbol"),
        ("largest_moves_of_day", "GreaterThanOrEqual(batch_timestamp"),
        ("threshold_alerts", "GreaterThan(price_change_percentage_24h,10.0)"),
        ("markets_list_normalize", "EqualTo(endpoint,markets)"),
        ("promotion_backlog", "StringStartsWith(object_key,raw-data/)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name", ["topic_offsets", "consumer_lag", "key_order_audit", "approx_hot_keys"]
)
def test_unused_message_value_column_is_pruned(plan_of, name):
    assert "message_value" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["coin_detail_normalize", "markets_list_normalize", "message_dead_letters"]
)
def test_documents_are_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(StructField(documents") == 1


@pytest.mark.parametrize(
    "name", ["top_gainers_losers", "approx_tracked_symbols", "relative_strength_index"]
)
def test_ticks_are_scanned_once(plan_of, name):
    assert plan_of(name, run=True).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        *(
            "moving_averages",
            "volume_spike_alerts",
            "max_drawdown",
            "market_share_as_of",
            "market_cap_index",
        ),
        *(
            "trending_follow_through",
            "topic_store_reconciliation",
            "return_correlations",
        ),
    ],
)
def test_ticks_are_scanned_once_including_intermediate_writes(plan_of, name):
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        plans = [
            plan_of(name),
            *(physical_plan(call.args[0]._df) for call in write_spy.call_args_list),
        ]
    assert len(re.findall(r"FileScan .*sf0\.001/price_ticks", "\n".join(plans))) == 1


@pytest.mark.parametrize(
    "name",
    ["moving_averages", "volume_spike_alerts", "max_drawdown", "market_share_as_of"],
)
def test_tick_windows_are_partitioned_by_range(plan_of, name):
    windows = [line for line in plan_of(name).splitlines() if " Window " in line]
    assert windows and all("_range" in line for line in windows)
