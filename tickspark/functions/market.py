"""Categories, ratios and alert rules for a single tick."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickspark.functions.ordering import as_column

PRICE_COL = "current_price_usd"
MARKET_CAP_COL = "market_cap_usd"
VOLUME_COL = "total_volume_usd"
PRICE_CHANGE_COL = "price_change_percentage_24h"


class LabeledBins(NamedTuple):
    """Numeric bins that map a value to the first label whose upper bound exceeds it, or to `top` if none does."""

    below: dict[str, float]
    top: str

    def sql(self, expr: str) -> str:
        """Return a SQL CASE expression that maps `expr` to its bin label, preserving nulls."""
        cases = " ".join(
            f"WHEN {expr} < {bound}D THEN '{label}'"
            for label, bound in self.below.items()
        )
        return f"CASE {cases} WHEN {expr} IS NOT NULL THEN '{self.top}' END"

    def of(self, expr: str) -> Column:
        return F.expr(self.sql(expr))


# Category names with their exclusive upper bounds, in US dollars or in percent.
PRICE_CATEGORIES = LabeledBins(
    {"micro": 0.01, "low": 1, "medium": 100, "high": 1000}, "ultra_high"
)
CAP_CATEGORIES = LabeledBins(
    {"nano": 1e6, "micro": 1e8, "small": 1e9, "medium": 1e10, "large": 1e11}, "mega"
)
VOLATILITY_CATEGORIES = LabeledBins({"low": 2, "medium": 5, "high": 10}, "extreme")
THREE_CAP_TIERS = LabeledBins({"Small Cap": 1e9, "Mid Cap": 1e10}, "Large Cap")
FIVE_CAP_TIERS = LabeledBins(
    {
        "Micro (<$1M)": 1e6,
        "Small ($1M-$100M)": 1e8,
        "Medium ($100M-$1B)": 1e9,
        "Large ($1B-$10B)": 1e10,
    },
    "Mega (>$10B)",
)


def is_reported(column: str) -> Column:
    """Return whether `column` is non-null and non-zero, since sources send 0 for missing values."""
    return F.col(column).isNotNull() & (F.col(column) != 0)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(100.0 * as_column(numerator), denominator)


def percent_change(old_value: Column | str, new_value: Column | str) -> Column:
    return percent(as_column(new_value) - as_column(old_value), old_value)


def success_percent(success_count: Column | str, failure_count: Column | str) -> Column:
    """Return successes as a percentage of all outcomes, or 0 if there are none."""
    return F.coalesce(
        percent(success_count, as_column(success_count) + as_column(failure_count)),
        F.lit(0.0),
    )


def run_success_rate() -> Column:
    """Return the percentage of a run's published records that reached both the hot store and the data lake."""
    delivered_count = F.least(
        F.zeroifnull("records_stored"), F.zeroifnull("records_uploaded")
    )
    return F.when(
        F.col("messages_sent") > 0, percent(delivered_count, "messages_sent")
    ).otherwise(0.0)


def distance_from_ath() -> Column:
    """Return how far the price is below the all-time high, as a percentage of that high."""
    return F.when(
        is_reported(PRICE_COL), percent(F.col("ath") - F.col(PRICE_COL), "ath")
    )


def enrichment_columns() -> dict[str, Column]:
    """Return the derived columns of an enriched tick, keyed by column name."""
    turnover = F.try_divide(VOLUME_COL, MARKET_CAP_COL)
    return {
        "price_category": F.when(
            is_reported(PRICE_COL), PRICE_CATEGORIES.of(PRICE_COL)
        ),
        "market_cap_category": F.when(
            is_reported(MARKET_CAP_COL), CAP_CATEGORIES.of(MARKET_CAP_COL)
        ),
        "volatility_24h": VOLATILITY_CATEGORIES.of(f"abs({PRICE_CHANGE_COL})"),
        "volume_market_cap_ratio": F.when(
            is_reported(PRICE_COL) & is_reported(VOLUME_COL), turnover
        ),
        "distance_from_ath_percent": distance_from_ath(),
    }


def exceeds_change_threshold(change_col: str, threshold: float) -> Column:
    """Return whether the tick has a price and the absolute value of `change_col` exceeds `threshold`; never null."""
    exceeds_threshold = (F.col(change_col) > threshold) | (
        F.col(change_col) < -threshold
    )
    return is_reported(PRICE_COL) & F.col(change_col).isNotNull() & exceeds_threshold


def display_symbol() -> Column:
    return F.coalesce("symbol", F.lit("UNKNOWN"))


def alert_text() -> Column:
    # format_number uses half-even rounding, unlike %.2f in format_string.
    formatted_change = F.expr(f"format_number({PRICE_CHANGE_COL}, '0.00')")
    return F.format_string(
        "ALERT: %s has %s%% price change in 24h", display_symbol(), formatted_change
    )
