"""Validation rules that ticks, market overviews and run metrics must pass before being stored.

Each rule is a SQL predicate that is true on violation, so null values pass the numeric checks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, str]

TICK_KEY_RULES: Rules = {
    "missing_symbol": "symbol IS NULL",
    "missing_fetch_timestamp": "fetch_timestamp IS NULL",
}

TICK_RULES: Rules = {
    **TICK_KEY_RULES,
    "negative_price": "current_price_usd < 0",
    "negative_market_cap": "market_cap_usd < 0",
    "negative_volume": "total_volume_usd < 0",
    "rank_below_one": "market_cap_rank < 1",
}

OVERVIEW_RULES: Rules = {
    "missing_fetch_timestamp": "fetch_timestamp IS NULL",
    "missing_data_source": "data_source IS NULL",
    "negative_market_cap": "total_market_cap_usd < 0",
    "negative_volume": "total_volume_24h_usd < 0",
    "first_dominance_range": "bitcoin_dominance_percentage NOT BETWEEN 0 AND 100",
    "second_dominance_range": "ethereum_dominance_percentage NOT BETWEEN 0 AND 100",
    "negative_active_count": "active_cryptocurrencies < 0",
}

METRICS_RULES: Rules = {
    "missing_run_timestamp": "run_timestamp IS NULL",
    "negative_sent": "messages_sent < 0",
    "negative_stored": "records_stored < 0",
    "negative_uploaded": "records_uploaded < 0",
    "rate_range": "success_rate NOT BETWEEN 0 AND 100",
}


def passes_rules(rules: Rules) -> Column:
    """Return a non-null boolean column that is true when a row violates no rules."""
    return F.expr(f"({' OR '.join(rules.values())}) IS NOT TRUE")


def with_validation_result(df: DataFrame, rules: Rules) -> DataFrame:
    """Add an `is_valid` flag and a `reasons` array of violated rule names, in rule order."""
    violations = (
        F.when(F.expr(condition), F.lit([name])).otherwise(F.array())
        for name, condition in rules.items()
    )
    reasons = F.when(passes_rules(rules), F.array()).otherwise(F.concat(*violations))
    return df.withColumns({"is_valid": passes_rules(rules), "reasons": reasons})
