"""Scalar expressions of the forecasting job, all JVM-side built-ins.

They stay inside whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliocast.constants import SITE_FAMILY_DIGITS


def midnight_offset(run_ts: dt.datetime, days: int) -> dt.datetime:
    """Midnight of the run date shifted by ``days`` (negative looks back)."""
    day = dt.datetime(run_ts.year, run_ts.month, run_ts.day)
    return day + dt.timedelta(days=days)


def ts_lit(value: dt.datetime) -> Column:
    """A naive wall-clock literal, typed ``timestamp_ntz``.

    Cast from its ISO text, so neither the Python nor the session time zone
    takes part; the optimizer folds it into a constant the scan can use.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_floor(col: Column | str) -> Column:
    """Start of the calendar hour a naive timestamp falls in.

    Built from the wall-clock fields, so no time zone is involved: a zoned
    round trip (``date_trunc``) would move readings inside a daylight-saving
    gap of the session's zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def site_code_from_name(name: Column | str) -> Column:
    """The at most 8 characters before the last one, after trailing spaces.

    ``rtrim`` drops only U+0020, and a negative start counts from the end,
    so names of nine characters or fewer yield what precedes their last one.
    """
    col = F.col(name) if isinstance(name, str) else name
    return F.substring(F.rtrim(col), -9, 8)


def round_energy(col: Column | str, scale: int = -2) -> Column:
    """Round to hundreds with ties to even: 50 -> 0, 150 -> 200, 250 -> 200."""
    return F.bround(F.col(col) if isinstance(col, str) else col, scale) + F.lit(0.0)


def encode_site(gtp: Column | str) -> Column:
    """Numeric site code: family letters become a digit, then read as int.

    The cast is ANSI, so a code of another family fails the job instead of
    silently becoming NULL.
    """
    col = F.col(gtp) if isinstance(gtp, str) else gtp
    for family, digit in SITE_FAMILY_DIGITS:
        col = F.replace(col, F.lit(family), F.lit(digit))
    return col.cast("int")


def zero_below(col: Column | str, threshold: float) -> Column:
    """Values under ``threshold`` become 0; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < F.lit(threshold), F.lit(0.0)).otherwise(c)


def floor_negative(col: Column | str) -> Column:
    """A negative forecast becomes 0."""
    return zero_below(col, 0.0)


def combine_peaks(recent: Column | str, seasonal: Column | str) -> Column:
    """The ceiling: the larger of two peaks, skipping a missing one."""
    return F.greatest(F.col(recent) if isinstance(recent, str) else recent,
                      F.col(seasonal) if isinstance(seasonal, str) else seasonal)


def mask_false_zeros(forecast: Column | str, ceiling: Column | str) -> Column:
    """A zero forecast under a positive ceiling is a gap to fill, not a value."""
    f = F.col(forecast) if isinstance(forecast, str) else forecast
    c = F.col(ceiling) if isinstance(ceiling, str) else ceiling
    return F.when((f == F.lit(0.0)) & (c > F.lit(0.0)), F.lit(None).cast("double")).otherwise(f)


def cap_forecast(*cols: Column | str) -> Column:
    """The least of the forecast and its bounds, skipping missing ones."""
    return F.least(*[F.col(c) if isinstance(c, str) else c for c in cols])
