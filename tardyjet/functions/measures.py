"""Column expressions that turn raw flight measures into the values the reports use.

Raw delays and the cancellation flag arrive as doubles, with nulls, NaN and stray
fractions. Every report reads them the same way:

* a delay is truncated toward zero to whole minutes; null, NaN or a value beyond
  the int range gives null;
* the flag is truncated toward zero and means "cancelled" when nonzero; null or NaN
  gives an unknown flag, and an unknown flag counts as flown.

All helpers return native Spark expressions, so they stay inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_minutes(delay: str | Column) -> Column:
    """Delay truncated toward zero to an int; null for null, NaN or out-of-range values."""
    c = _col(delay)
    return F.when(~F.isnan(c), c.try_cast("int"))


def cancelled_flag(flag: str | Column) -> Column:
    """Boolean cancellation flag: true when the value truncated toward zero is nonzero.

    ``|x| >= 1`` is exactly "trunc(x) != 0", so 0.5 reads as false and very large values
    as true without an int overflow. Null and NaN give null (unknown).
    """
    c = _col(flag)
    return F.when(~F.isnan(c), F.abs(c) >= F.lit(1.0))


def is_flown(flag: str | Column) -> Column:
    """True unless the flight is known to be cancelled; an unknown flag counts as flown."""
    return ~F.coalesce(cancelled_flag(flag), F.lit(False))


def is_flown_flag(is_cancelled: str | Column) -> Column:
    """Same rule over an already normalised boolean ``IsCancelled`` column."""
    return ~_col(is_cancelled).eqNullSafe(F.lit(True))


def late_departure(minutes: str | Column) -> Column:
    """1 when the departure delay in whole minutes is above zero, else 0 (null is on time)."""
    return F.when(_col(minutes) > 0, F.lit(1)).otherwise(F.lit(0))


def arrival_lateness(minutes: str | Column) -> Column:
    """Arrival delay floored at zero: early arrivals count as 0, null stays null."""
    c = _col(minutes)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def normalized_measures(df, dep: str = "dep_delay", arr: str = "arr_delay", flag: str = "cancelled"):
    """Adds ``DepMin``, ``ArrMin`` (whole minutes), ``IsCancelled`` and ``Flown`` columns."""
    return df.withColumns(
        {
            "DepMin": whole_minutes(dep),
            "ArrMin": whole_minutes(arr),
            "IsCancelled": cancelled_flag(flag),
            "Flown": is_flown(flag),
        }
    )
