"""Health metrics for scheduled runs and producers, derived from their logs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions.market import run_success_rate, success_percent
from tickspark.functions.ordering import newest_first
from tickspark.functions.times import seconds_between, utc_date
from tickspark.operators.keyed import first_per_key, with_global_rank
from tickspark.schemas import RUN_METRICS_SCHEMA

MAX_RETRIES = 3

# Maps each task to the run metrics column that holds its record count.
COUNTED_TASKS = {
    "publish": "messages_sent",
    "store": "records_stored",
    "upload": "records_uploaded",
}


def run_metrics(attempts: DataFrame) -> DataFrame:
    """Compute each run's record counts and success rate, counting only tasks whose last attempt succeeded."""
    outcomes = attempts.select(
        "run_id",
        "task",
        "try_number",
        "attempt_id",
        "state",
        "record_count",
        "run_timestamp",
    )
    last_attempts = _get_last_attempts(outcomes, earliest=F.min("run_timestamp"))

    def is_task_successful(task: str) -> Column:
        return (F.col("task") == task) & (F.col("state") == "success")

    runs = last_attempts.groupBy("run_id").agg(
        F.min("earliest").alias("run_timestamp"),
        *(
            F.zeroifnull(
                F.max(F.when(is_task_successful(task), F.col("record_count")))
            ).alias(metric_col)
            for task, metric_col in COUNTED_TASKS.items()
        ),
        F.when(F.bool_or(is_task_successful("upload")), "success")
        .otherwise("failed")
        .alias("upload_status"),
    )
    return runs.withColumn("success_rate", run_success_rate())


def get_metrics_history(metrics: DataFrame, since: datetime) -> DataFrame:
    """Return reported metrics and success rates for runs at or after `since`, ranked newest first."""
    id_col, *metric_cols = RUN_METRICS_SCHEMA.names
    recent_metrics = metrics.filter(F.col("run_timestamp") >= since).select(
        id_col, *metric_cols
    )
    ranked_metrics = with_global_rank(
        recent_metrics, newest_first("run_timestamp", id_col)
    )
    return ranked_metrics.select(
        id_col, "place", *metric_cols, run_success_rate().alias("success_rate")
    )


def build_failure_alerts(attempts: DataFrame) -> DataFrame:
    """Return one alert per run and task whose last attempt failed, excluding tasks that succeeded on retry."""
    is_failed = F.col("state") == "failed"
    last_attempts = _get_last_attempts(
        attempts.drop("record_count"), failed_attempts=F.count_if(is_failed)
    )
    return last_attempts.filter(is_failed).select(
        "run_id",
        "task",
        "run_timestamp",
        "try_number",
        F.coalesce("ended_at", "started_at").alias("failed_at"),
        "failed_attempts",
        (F.col("try_number") > MAX_RETRIES).alias("retries_exhausted"),
    )


def task_success_rates(attempts: DataFrame) -> DataFrame:
    """Aggregate outcomes, retries and the duration of successful attempts per task and UTC day."""
    is_success = F.col("state") == "success"
    success_count = F.count_if(is_success)
    failed_count = F.count_if(F.col("state") == "failed")
    duration_seconds = F.when(
        is_success & (F.col("ended_at") >= F.col("started_at")),
        seconds_between("started_at", "ended_at"),
    )
    return attempts.groupBy("task", utc_date("run_timestamp").alias("run_date")).agg(
        F.count("*").alias("attempts"),
        success_count.alias("succeeded"),
        failed_count.alias("failed"),
        F.count_if(F.col("try_number") > 1).alias("retries"),
        success_percent(success_count, failed_count).alias("success_rate"),
        F.avg(duration_seconds).alias("avg_seconds"),
        F.max(duration_seconds).alias("max_seconds"),
    )


def summarize_producer_cycles(send_log: DataFrame) -> DataFrame:
    """Compute fetched, sent and failed record counts and send duration per producer cycle and topic."""
    group_cols = ("producer_id", "cycle_id", "topic")
    sends = send_log.select("send_id", *group_cols, "sent_at", "outcome").distinct()
    sent_count = _count_outcome("sent")
    failed_count = F.count("*") - _count_outcome("sent")
    return sends.groupBy(*group_cols).agg(
        F.count("*").alias("records_fetched"),
        sent_count.alias("records_sent"),
        failed_count.alias("records_failed"),
        success_percent(sent_count, failed_count).alias("success_rate"),
        F.min("sent_at").alias("started_at"),
        seconds_between(F.min("sent_at"), F.max("sent_at")).alias("send_seconds"),
    )


def send_summary(send_log: DataFrame) -> DataFrame:
    """Count sends per topic, with failures broken down by cause."""
    sends = send_log.select("send_id", "topic", "outcome").distinct()
    sent_count, timeout_count, broker_error_count = map(
        _count_outcome, ("sent", "timeout", "broker_error")
    )
    failed_count = F.count("*") - sent_count
    return sends.groupBy("topic").agg(
        F.count("*").alias("total"),
        sent_count.alias("sent"),
        failed_count.alias("failed"),
        timeout_count.alias("timeouts"),
        broker_error_count.alias("broker_errors"),
        (failed_count - timeout_count - broker_error_count).alias("other_errors"),
    )


def _get_last_attempts(attempts: DataFrame, **aggregates: Column) -> DataFrame:
    return first_per_key(
        attempts,
        ["run_id", "task"],
        [-F.col("try_number"), -F.col("attempt_id")],
        **aggregates,
    )


def _count_outcome(outcome: str) -> Column:
    return F.count_if(F.col("outcome") == outcome)
