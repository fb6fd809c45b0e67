import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import time_ago, create_df, keyed, collect_records, make_tick
from tickspark.operators import models
from tickspark.plans import analytics
from tickspark.sources.tables import read_ticks

PRICE_CHANGE_COL = "price_change_percentage_24h"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_forecast_outperforms_baseline_on_held_out_days(spark, data_dir):
    forecast_pdf = analytics.volatility_forecast(spark, data_dir).toPandas()
    mae = {
        name: (forecast_pdf[name] - forecast_pdf["actual_move"]).abs().mean()
        for name in ("predicted_move", "baseline_move")
    }
    assert len(forecast_pdf) >= 300 and (forecast_pdf["predicted_move"] >= 0).all()
    assert mae["predicted_move"] < 0.9 * mae["baseline_move"]


def test_forecast_has_no_lookahead_bias(spark, data_dir):
    def get_predictions(df):
        forecast_df = models.forecast_moves(df, analytics.DEFAULT_FIRST_FORECAST_DAY)
        return keyed(
            forecast_df.where(F.col("trade_date") == date(2025, 1, 10)),
            "symbol",
            "predicted_move",
        )

    ticks_df = read_ticks(spark, data_dir)
    shock_factor = F.when(
        F.col("fetch_timestamp") >= time_ago(days=5, hours=18), 50.0
    ).otherwise(1.0)
    assert get_predictions(
        ticks_df.withColumn(PRICE_CHANGE_COL, F.col(PRICE_CHANGE_COL) * shock_factor)
    ) == pytest.approx(get_predictions(ticks_df))


def test_forecast_without_history_falls_back_to_previous_day(spark):
    moves = [(3, 1.0), (1, -2.0), (1, 4.0), (1, None), (0, -9.0)]
    ticks = [
        make_tick(1, at=time_ago(days=days), price_change_percentage_24h=change)
        for days, change in moves
    ]
    (row,) = models.forecast_moves(
        create_df(spark, "price_ticks", ticks), date(2025, 1, 1)
    ).collect()
    assert tuple(row) == ("AAA", date(2025, 1, 15), 9.0, None, pytest.approx(3.0))


def test_forecast_handles_constant_series(spark):
    ticks = [
        make_tick(day, at=time_ago(days=day), price_change_percentage_24h=2.0)
        for day in range(60)
    ]
    rows = collect_records(
        models.forecast_moves(create_df(spark, "price_ticks", ticks), date(2025, 1, 14))
    )
    assert [(row["baseline_move"], row["predicted_move"]) for row in rows] == [
        (2.0, pytest.approx(2.0))
    ] * 2


def test_forecast_tracks_volatility_beyond_training_range(spark):
    moves = {day: 1.0 + day % 2 / 10 if day > 9 else 60.0 for day in range(40)}
    ticks = [
        make_tick(day, at=time_ago(days=day), price_change_percentage_24h=move)
        for day, move in moves.items()
    ]
    forecast_df = models.forecast_moves(
        create_df(spark, "price_ticks", ticks), date(2025, 1, 5)
    )
    assert keyed(forecast_df, "trade_date", "predicted_move")[date(2025, 1, 15)] > 30


def test_forecast_learns_from_single_training_example(spark):
    ticks = [
        make_tick(day, at=time_ago(days=day), price_change_percentage_24h=8.0 / 2**day)
        for day in range(3)
    ]
    (row,) = models.forecast_moves(
        create_df(spark, "price_ticks", ticks), date(2025, 1, 15)
    ).collect()
    assert 4 < row.predicted_move < 10


def test_clusters_are_compact_and_independent_of_partitioning(spark, data_dir):
    clusters_pdf = analytics.coin_behaviour_clusters(spark, data_dir).toPandas()
    features = clusters_pdf[["log_cap", "avg_move", "log_turnover"]].to_numpy()
    labels = clusters_pdf["cluster_id"].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.5 * (
        scaled_features**2
    ).sum()
    assert (
        np.linalg.norm(scaled_features[:, None] - centroids, axis=2).argmin(axis=1)
        == labels
    ).mean() >= 0.95

    reclustered_df = models.cluster_by_behaviour(
        read_ticks(spark, data_dir).repartition(13)
    )
    assert keyed(reclustered_df, "symbol", "cluster_id") == dict(
        zip(clusters_pdf["symbol"], labels)
    )


@pytest.mark.parametrize("caps", [[], [100], [100, 100], [100, 10**6]])
def test_clustering_handles_fewer_symbols_than_clusters(spark, caps):
    def make_symbol_ticks(symbol, cap, count):
        return [
            make_tick(
                1,
                symbol,
                market_cap_usd=cap,
                total_volume_usd=10,
                price_change_percentage_24h=-3.0,
            )
        ] * count

    excluded_ticks = (
        make_symbol_ticks("FEW", 100, 4)
        + make_symbol_ticks("FEW", 0, 5)
        + make_symbol_ticks(None, 100, 5)
    )
    ticks = [
        row
        for index, cap in enumerate(caps)
        for row in make_symbol_ticks(str(index), cap, 5)
    ] + excluded_ticks
    rows = (
        models.cluster_by_behaviour(create_df(spark, "price_ticks", ticks))
        .orderBy("symbol")
        .collect()
    )
    assert [row[1:4] for row in rows] == [
        pytest.approx((math.log10(cap), 3.0, math.log10(10 / cap))) for cap in caps
    ]
    assert len({row.cluster_id for row in rows}) == len(set(caps))


def test_flags_injected_outliers_but_not_level_shifts(spark):
    rng = random.Random(9)
    ticks = [
        make_tick(-1, coin_id="new"),
        make_tick(-2, coin_id=None),
        make_tick(-3, price=0.0, coin_id="calm"),
    ]
    outlier_ids = set()
    for coin, volatility in (("pegged", 0.0), ("calm", 0.003), ("wild", 0.04)):
        level = 1.0
        for step in range(400):
            level *= math.exp(rng.gauss(0, volatility)) * (0.3 if step == 200 else 1)
            price = level * (rng.choice([10, 0.1]) if step % 50 == 17 else 1)
            volume = (
                int(rng.uniform(900, 1100) * (12 if step % 50 == 33 else 1))
                if step % 90
                else None
            )
            if step % 50 in (17, 33):
                outlier_ids.add(len(ticks))
            ticks.append(
                make_tick(
                    len(ticks),
                    at=time_ago(hours=400 - step),
                    price=price,
                    coin_id=coin,
                    total_volume_usd=volume,
                )
            )
    scores = {
        row["tick_id"]: row
        for row in collect_records(
            models.score_tick_anomalies(create_df(spark, "price_ticks", ticks))
        )
    }
    assert len(scores) == len(ticks) - 2 and scores[-1]["price_score"] is None
    assert {
        tick_id for tick_id, row in scores.items() if row["is_anomaly"]
    } == outlier_ids


def test_flags_price_outlier_at_any_position_in_short_history(spark):
    def get_price(index, outlier_index):
        return (1 + index / 100) * (10 if index == outlier_index else 1)

    ticks = [
        make_tick(
            10 * outlier_index + index,
            at=time_ago(hours=5 - index),
            price=get_price(index, outlier_index),
            coin_id=f"coin-{outlier_index}",
        )
        for outlier_index in range(5)
        for index in range(5)
    ]
    anomalies_df = models.score_tick_anomalies(
        create_df(spark, "price_ticks", ticks)
    ).where("is_anomaly")
    assert {row.tick_id for row in anomalies_df.collect()} == {0, 11, 22, 33, 44}


def test_anomaly_rate_is_low_on_collected_data(spark, data_dir):
    (anomaly_rate,) = (
        analytics.price_anomaly_model(spark, data_dir)
        .agg(F.avg(F.col("is_anomaly").cast("int")))
        .first()
    )
    assert 0.001 < anomaly_rate < 0.03
