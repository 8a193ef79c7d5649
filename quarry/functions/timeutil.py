"""Market-time helpers.

The exchange keeps local time UTC+05:45 all year and trades Sunday to
Thursday.  Stored instants are UTC; these expressions shift them by the fixed
offset, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market local time: a fixed offset from UTC, as a zone id and in minutes.
MARKET_OFFSET = "+05:45"
MARKET_OFFSET_MINUTES = 345
# Trading days, as English day names.
TRADING_DAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday")
# Trading hours: local wall-clock hours 11 through 15 (11:00:00 to 15:59:59.999999).
TRADING_FIRST_HOUR = 11
TRADING_LAST_HOUR = 15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts, offset: str = MARKET_OFFSET) -> Column:
    """Instant -> market wall-clock time as TIMESTAMP_NTZ, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit(offset), _col(ts).cast("timestamp_ntz"))


def local_date(ts, offset: str = MARKET_OFFSET) -> Column:
    """Instant -> calendar date in market time."""
    return F.to_date(local_time(ts, offset))


def weekday_name(ts_ntz) -> Column:
    """English day name of a wall-clock time, e.g. 'Sunday'."""
    return F.date_format(_col(ts_ntz), "EEEE")


def in_trading_hours(ts, offset: str = MARKET_OFFSET, minute: int | None = None) -> Column:
    """True for instants on Sunday-Thursday, local hours 11 to 15 inclusive.

    With ``minute`` only that minute of each hour counts (an hourly schedule
    firing at, say, minute 5).
    """
    lt = local_time(ts, offset)
    dow = F.dayofweek(lt)  # 1 = Sunday ... 7 = Saturday
    hr = F.hour(lt)
    cond = dow.between(1, 5) & hr.between(TRADING_FIRST_HOUR, TRADING_LAST_HOUR)
    if minute is not None:
        cond = cond & (F.minute(lt) == minute)
    return cond


def run_key(ts, name: str) -> tuple[Column, Column]:
    """Ledger key of a run: its logical date and the job name."""
    return F.to_date(_col(ts)).alias("dt"), F.lit(name).alias("dag_id")
