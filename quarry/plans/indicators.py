"""Trend and momentum indicators of the daily closes, as features for price models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quarry.plans import history

#: Days of the relative strength index.
RSI_DAYS = 14


def smoothed(changes: pd.Series, days: int) -> pd.Series:
    """Mean of the first ``days`` values, then each new value with the weight 1 / ``days``; null before."""
    seeded = changes.iloc[days - 1:].copy()
    if len(seeded):
        seeded.iloc[0] = changes.iloc[:days].mean()
    return seeded.ewm(alpha=1 / days, adjust=False).mean().reindex(changes.index)


def symbol_indicators(rows: pd.DataFrame) -> pd.DataFrame:
    """Indicators of one symbol's days."""
    rows = rows.sort_values("date", ignore_index=True)
    close = rows["close"]
    change = close.diff().iloc[1:]
    gain, loss = smoothed(change.clip(lower=0), RSI_DAYS), smoothed(-change.clip(upper=0), RSI_DAYS)
    moved = (gain + loss).where(lambda s: s != 0)
    return rows.assign(
        ema_12=close.ewm(span=12, adjust=False).mean(), ema_26=close.ewm(span=26, adjust=False).mean(),
        rsi_14=(100 * gain / moved).reindex(rows.index))


def indicators(series: DataFrame) -> DataFrame:
    """``symbol, date, close, ema_12, ema_26, rsi_14`` for every row of a daily series.

    A task holds one symbol's trading days, which its years of trading bound.
    """
    daily = series.select("symbol", "date", "close")
    out = daily.groupBy("symbol").applyInPandas(
        symbol_indicators, "symbol string, date date, close double, ema_12 double, ema_26 double, rsi_14 double")
    return out.replace(float("nan"), None, ["rsi_14"])


def technical_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Moving averages and relative strength index of every symbol's daily closes."""
    return indicators(history.daily_series(spark, base))
