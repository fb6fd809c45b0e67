"""Models trained on tick history: next-day move forecasting, coin clustering and anomaly detection."""

import math
from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickspark.files import materialize, materialize_with_metrics
from tickspark.functions.market import (
    MARKET_CAP_COL,
    PRICE_CHANGE_COL,
    PRICE_COL,
    VOLUME_COL,
)
from tickspark.functions.times import utc_date
from tickspark.operators.indicators import TICK_ORDER, previous_day_value
from tickspark.operators.keyed import join_dimension
from tickspark.operators.series import with_bounded_window
from tickspark.operators.ticks import filter_series_ticks
from tickspark.session import cached

_RIDGE_PENALTY = 1.0
_SYMBOLS_PER_TASK = 200_000
_MAX_CLUSTERING_ATTEMPTS = 5

# Lower bound on a coin's typical step size, in log space. Without it, tiny fluctuations
# in a pegged coin would be flagged as anomalies.
_MIN_STEP = {"price": 0.02, "volume": 0.05}
# A spike is flagged when it exceeds this multiple of the typical step size.
_ANOMALY_THRESHOLDS = {"price": 10.0, "volume": 4.0}
# Weight of the prior on the typical step size, in pseudo-observations.
_PRIOR_STEPS = 10


def forecast_moves(ticks: DataFrame, first_forecast_day: date) -> DataFrame:
    """Predict each symbol's mean absolute 24-hour change for each day from `first_forecast_day` onward.

    A ridge regression, trained only on earlier days, predicts the difference from the previous day's
    move using lagged, five-day rolling mean and expanding mean features. With less training data,
    the forecast shrinks towards the previous day's move. Moves are log-transformed to limit the
    influence of outliers. `baseline_move`, the training set mean, serves as the benchmark.
    """
    daily_moves_df = (
        filter_series_ticks(ticks)
        .filter(F.col(PRICE_CHANGE_COL).isNotNull())
        .groupBy("symbol", utc_date("fetch_timestamp").alias("trade_date"))
        .agg(F.avg(F.abs(PRICE_CHANGE_COL)).alias("actual_move"))
        .withColumn("label", F.log1p("actual_move"))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    features = {
        "yesterday": previous_day_value("label"),
        "recently": F.avg("label").over(symbol_window.rowsBetween(-5, -1)),
        "so_far": F.avg("label").over(
            symbol_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    features_df = materialize(
        daily_moves_df.withColumns(features).filter(F.col("yesterday").isNotNull())
    )
    train_df = features_df.filter(F.col("trade_date") < first_forecast_day)
    terms = [F.lit(1.0), *map(F.col, features)]
    baseline, xtx, xty = train_df.agg(
        F.avg("actual_move"),
        F.array(
            *(
                F.array(*(F.zeroifnull(F.sum(x_i * x_j)) for x_j in terms))
                for x_i in terms
            )
        ),
        F.array(
            *(
                F.zeroifnull(F.sum(term * (F.col("label") - F.col("yesterday"))))
                for term in terms
            )
        ),
    ).first()
    weights = np.linalg.solve(np.array(xtx) + _RIDGE_PENALTY * np.eye(len(terms)), xty)
    linear_predictor = sum(
        (weight * term for weight, term in zip(weights.tolist(), terms)),
        F.col("yesterday"),
    )
    log_prediction = F.greatest(linear_predictor, F.lit(0.0))
    return features_df.filter(F.col("trade_date") >= first_forecast_day).select(
        "symbol",
        "trade_date",
        "actual_move",
        F.lit(baseline).cast("double").alias("baseline_move"),
        F.round(F.expm1(log_prediction), 6).alias("predicted_move"),
    )


def cluster_by_behaviour(
    ticks: DataFrame, num_clusters: int = 5, min_ticks: int = 5
) -> DataFrame:
    """Cluster symbols with k-means on standardized market cap, volatility and turnover.

    Training is retried with a new seed if a cluster is empty or less than half of the variance is explained.
    """
    features = {
        "log_cap": F.log10(MARKET_CAP_COL),
        "avg_move": F.abs(PRICE_CHANGE_COL),
        "log_turnover": F.log10(F.col(VOLUME_COL) / F.col(MARKET_CAP_COL)),
    }
    features_df = materialize(
        ticks.filter(
            F.col("symbol").isNotNull()
            & F.col(PRICE_CHANGE_COL).isNotNull()
            & (F.col(MARKET_CAP_COL) > 0)
            & (F.col(VOLUME_COL) > 0)
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("ticks"),
            *(F.avg(value).alias(name) for name, value in features.items()),
        )
        .filter(F.col("ticks") >= min_ticks)
        .drop("ticks")
    )
    num_symbols, *feature_stats = features_df.agg(
        F.count("*"), *(F.array(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    # Rounding, plus fixed partitioning and row order, keeps the clusters independent of input partitioning.
    scaled_features = [
        F.round((F.col(name) - mean) / stddev, 6)
        for name, (mean, stddev) in zip(features, feature_stats)
        if num_symbols and stddev > 1e-12 * abs(mean)
    ]
    if not scaled_features:
        return features_df.withColumn("cluster_id", F.lit(0))
    vectors_df = features_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    train_df = vectors_df.repartition(
        math.ceil(num_symbols / _SYMBOLS_PER_TASK), "symbol"
    ).sortWithinPartitions("symbol")

    models = []
    with cached(train_df):
        for seed in range(_MAX_CLUSTERING_ATTEMPTS):
            models.append(
                KMeans(
                    k=num_clusters,
                    seed=seed,
                    maxIter=50,
                    tol=1e-3,
                    predictionCol="cluster_id",
                ).fit(train_df)
            )
            summary = models[-1].summary
            if all(
                summary.clusterSizes
            ) and summary.trainingCost <= 0.5 * num_symbols * len(scaled_features):
                break
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors_df)
        .drop("features")
    )


def score_tick_anomalies(ticks: DataFrame) -> DataFrame:
    """Compute price and volume anomaly scores for each of a coin's ticks with a positive price.

    A real move persists, while a bad tick deviates from its neighbours on both sides. A spike is
    the distance by which the log price or log volume falls outside the range between the medians
    of the three preceding and three following ticks. Scores are spikes divided by the coin's typical
    step size: the 80th percentile of its steps, shrunk towards the market-wide value for small samples.
    If one side has fewer than three ticks, only the other is used; if both do, the middle values of
    all neighbours are used. Ticks with no neighbours have null scores.
    """

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{metric}_{side}": F.sort_array(
                F.array_compact(
                    F.array(
                        *(shift_fn(metric, offset).over(window) for offset in (1, 2, 3))
                    )
                )
            )
            for metric in _ANOMALY_THRESHOLDS
            for side, shift_fn in (("before", F.lag), ("after", F.lead))
        }

    prices_df = filter_series_ticks(ticks, "coin_id").filter(F.col(PRICE_COL) > 0)
    prices_df = prices_df.select(
        "tick_id", "coin_id", "fetch_timestamp", PRICE_COL, VOLUME_COL
    )
    log_values_df = prices_df.withColumns(
        {"price": F.log(PRICE_COL), "volume": F.log(VOLUME_COL)}
    )
    windowed_df = with_bounded_window(
        log_values_df,
        ["coin_id"],
        TICK_ORDER,
        build_neighbour_columns,
        before=3,
        after=3,
    )
    tick_stats_df = materialize(
        windowed_df.select(
            *log_values_df.columns,
            *(
                _expected_value(name).alias(f"{name}_expected")
                for name in _ANOMALY_THRESHOLDS
            ),
            *(
                F.abs(F.col(name) - _full_window_median(f"{name}_before")).alias(
                    f"{name}_step"
                )
                for name in _ANOMALY_THRESHOLDS
            ),
        )
    )
    scores, is_anomaly = {}, F.lit(False)
    for metric, threshold in _ANOMALY_THRESHOLDS.items():
        scores[metric] = F.abs(F.col(metric) - F.col(f"{metric}_expected")) / F.col(
            f"{metric}_normal"
        )
        is_anomaly |= F.zeroifnull(scores[metric]) > threshold
    return join_dimension(
        tick_stats_df, _estimate_typical_steps(tick_stats_df), ["coin_id"]
    ).select(
        *prices_df.columns,
        F.exp("price_expected").alias("expected_price"),
        *(score.alias(f"{metric}_score") for metric, score in scores.items()),
        is_anomaly.alias("is_anomaly"),
    )


def _full_window_median(side: str) -> Column:
    """Return the median of the sorted array column `side`, or null unless it contains all three neighbours."""
    return F.when(F.size(side) == 3, F.get(side, 1))


def _expected_value(metric: str) -> Column:
    """Clamp the tick's value to the range between the medians of its preceding and following neighbours."""
    neighbour_cols = (f"{metric}_before", f"{metric}_after")
    medians = list(map(_full_window_median, neighbour_cols))
    all_neighbours = F.sort_array(F.concat(*neighbour_cols))
    lower_bound = F.coalesce(
        F.least(*medians),
        F.get(all_neighbours, F.shiftright(F.size(all_neighbours) - 1, 1)),
    )
    upper_bound = F.coalesce(
        F.greatest(*medians),
        F.get(all_neighbours, F.shiftright(F.size(all_neighbours), 1)),
    )
    return F.when(
        lower_bound.isNotNull(), F.least(F.greatest(metric, lower_bound), upper_bound)
    )


def _estimate_typical_steps(tick_stats_df: DataFrame) -> DataFrame:
    """Estimate each coin's typical step size as a weighted geometric mean of the per-coin and market-wide estimates.

    The market-wide estimate in turn uses `_MIN_STEP` as its prior.
    """

    def aggregate_step_stats(metric: str) -> Column:
        step_col = f"{metric}_step"
        typical_step = F.greatest(
            F.percentile_approx(step_col, 0.8, 1000), F.lit(_MIN_STEP[metric])
        )
        return F.struct(
            F.count(step_col).alias("steps"),
            (F.count(step_col) * F.log(typical_step)).alias("logs"),
        ).alias(metric)

    def shrink_to_prior(
        weighted_log_sum: Column, step_count: Column, prior: float
    ) -> Column:
        return (F.zeroifnull(weighted_log_sum) + _PRIOR_STEPS * prior) / (
            F.zeroifnull(step_count) + _PRIOR_STEPS
        )

    coin_stats_df, *market_priors = materialize_with_metrics(
        tick_stats_df.groupBy("coin_id").agg(*map(aggregate_step_stats, _MIN_STEP)),
        *(
            shrink_to_prior(
                F.sum(f"{name}.logs"), F.sum(f"{name}.steps"), math.log(min_step)
            )
            for name, min_step in _MIN_STEP.items()
        ),
    )
    typical_step_cols = (
        F.exp(
            shrink_to_prior(F.col(f"{name}.logs"), F.col(f"{name}.steps"), prior)
        ).alias(f"{name}_normal")
        for name, prior in zip(_MIN_STEP, market_priors)
    )
    return coin_stats_df.select("coin_id", *typical_step_cols)
