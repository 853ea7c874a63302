"""Top-down forecasting of daily deposits per bridge and source chain.

Individual series are short and noisy but correlated, so weekly seasonality and trend are fitted on
their total. The total forecast is then allocated to each series by its recent share.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from bridgeflow.functions.literals import is_in
from bridgeflow.operators.frames import aggregate

SERIES_KEY = ("bridge_name", "source_chain")
# Days above this multiple of their weekday's median are outliers and are excluded from the fit.
SPIKE_FACTOR = 1.75
# Half-life of the exponential decay applied to each day's weight.
HALF_LIFE_DAYS = 42
MIN_TREND_DAYS = 14


@dataclass(frozen=True)
class MarketTrend:
    """Model of total daily deposits: (level + slope * day) * weekday factor.

    Days are offsets from the first forecast day, so historical days are negative.
    """

    level: float
    slope: float
    weekday_factors: tuple[float, ...]
    spike_days: tuple[int, ...]

    @classmethod
    def fit(cls, daily_totals: dict[int, int]) -> Self:
        """Alternately fit weekday factors and trend to daily totals; missing days count as 0."""
        days = np.arange(min([*daily_totals, -7]), 0)
        counts = np.array([daily_totals.get(day, 0) for day in days], dtype=float)
        baseline = np.array(
            [np.median(counts[days % 7 == weekday]) for weekday in range(7)]
        )[days % 7]
        is_spike = counts > np.maximum(
            SPIKE_FACTOR * baseline, baseline + 4 * np.sqrt(baseline + 1)
        )
        spike_days, days, counts = days[is_spike], days[~is_spike], counts[~is_spike]
        weights = 0.5 ** (-days / HALF_LIFE_DAYS)

        level, slope, weekdays = 1.0, 0.0, days % 7
        for _ in range(3):
            trend = np.maximum(level + slope * days, 1e-9)
            observed, expected = (
                np.bincount(weekdays, weights * values) for values in (counts, trend)
            )
            factors = observed / expected
            if len(daily_totals) >= MIN_TREND_DAYS:
                design = (np.sqrt(weights) * factors[weekdays])[:, None] * np.vander(
                    days, 2
                )
                slope, level = np.linalg.lstsq(design, np.sqrt(weights) * counts)[0]
        return cls(
            float(level),
            float(slope),
            tuple(factors.tolist()),
            tuple(spike_days.tolist()),
        )

    def total(self, day: int) -> float:
        return max(self.level + self.slope * day, 0.0) * self.weekday_factors[day % 7]


def forecast(daily_counts: DataFrame, start_date: date, days: int) -> DataFrame:
    """Return `forecast_count` per series for `days` from `start_date`, fitted on earlier days."""
    indexed_counts = daily_counts.selectExpr(
        "*", f"datediff(report_day, DATE '{start_date}') AS day"
    )
    history = indexed_counts.filter("day < 0")
    market_trend = MarketTrend.fit(
        dict(aggregate(history, ["day"], total="sum(deposit_count)").collect())
    )
    weight = f"if({is_in('day', market_trend.spike_days)}, 0, pow(0.5, -day / {HALF_LIFE_DAYS}))"
    series = aggregate(history, SERIES_KEY, recent=f"sum(deposit_count * {weight})")
    (weighted_total,) = series.selectExpr("sum(recent)").first()
    stack_args = ", ".join(
        f"DATE '{start_date + timedelta(day)}', recent * {market_trend.total(day) / (weighted_total or 1)}D"
        for day in range(days)
    )
    return series.selectExpr(
        *SERIES_KEY, f"stack({days}, {stack_args}) AS (forecast_day, forecast_count)"
    )


def with_actual_counts(forecasts: DataFrame, daily_counts: DataFrame) -> DataFrame:
    actuals = daily_counts.withColumnRenamed("report_day", "forecast_day")
    return forecasts.join(actuals, [*SERIES_KEY, "forecast_day"], "left").selectExpr(
        *SERIES_KEY,
        "forecast_day",
        "coalesce(deposit_count, 0) AS actual_count",
        "forecast_count",
    )


def forecast_error(predictions: DataFrame) -> DataFrame:
    return aggregate(
        predictions,
        [],
        actual_deposits="sum(actual_count)",
        total_absolute_error="sum(abs(forecast_count - actual_count))",
    )
