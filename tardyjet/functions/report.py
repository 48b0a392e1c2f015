"""Text rendering of report rows, as native Spark expressions.

Numbers print with two decimals, rounded half up from the double's exact binary
value: 0.125 is exactly representable and prints ``0.13``, while 1.005 is stored as
1.00499999999999989... and prints ``1.00``. Java's ``%.2f`` rounds the shortest decimal
form instead, so it is not used. The rounding below stays in double arithmetic and
decides the one hard case, a value within an ulp of a tie, exactly: the product
``200 * x`` is split into two doubles (Dekker's splitting) whose sum is exact, and
that sum is compared with the odd integer of the tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def _twice_hundred_at_least(a: Column, m: Column) -> Column:
    """Exactly ``200 * a >= m`` for a non-negative double ``a`` and an integral double ``m``."""
    c = a * F.lit(_SPLIT)
    hi = c - (c - a)
    lo = a - hi
    # 200 * hi and 200 * lo are exact (at most 34 significant bits), and 200 * hi - m is
    # exact because both are multiples of hi's ulp and the result is no larger than either.
    return (hi * F.lit(200.0) - m) >= -(lo * F.lit(200.0))


def two_decimals(value: str | Column) -> Column:
    """``value`` as text with two decimals, half up from its exact binary value; null stays null."""
    x = F.col(value) if isinstance(value, str) else value
    a = F.abs(x)
    guess = F.floor(a * F.lit(100.0) + F.lit(0.5)).cast("double")
    # Correct the guess by at most one so that 2*guess - 1 <= 200*a < 2*guess + 1.
    below = ~_twice_hundred_at_least(a, guess * 2 - 1)
    above = _twice_hundred_at_least(a, guess * 2 + 1)
    exact = F.when(below, guess - 1).when(above, guess + 1).otherwise(guess)
    hundredths = exact.cast("decimal(38,0)")
    units = F.floor(hundredths / 100).cast("decimal(38,0)")
    cents = (hundredths - units * 100).cast("int")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, units.cast("string"), F.lit("."), F.lpad(cents.cast("string"), 2, "0"))
    return F.when(x.isNotNull(), text)


def name_text(name: str | Column) -> Column:
    """A name as printed in a report line: a null name prints ``null``."""
    c = F.col(name) if isinstance(name, str) else name
    return F.coalesce(c, F.lit("null"))


# Report line formats (fixed, so reports read the same everywhere):
#   punctual airlines:  "<AirlineDesc>: <share * 100, two decimals>% delays"
#   airlines to a city: "<AirlineDesc>: <count> flights"
#   worst pairs:        "<AirlineDesc> to <DestAirportDesc>: <mean, two decimals> min (avg)"


def punctual_line(airline: str | Column, share: str | Column) -> Column:
    """``<AirlineDesc>: <share*100>% delays``."""
    s = F.col(share) if isinstance(share, str) else share
    return F.concat(name_text(airline), F.lit(": "), two_decimals(s * 100), F.lit("% delays"))


def city_line(airline: str | Column, count: str | Column) -> Column:
    """``<AirlineDesc>: <count> flights``."""
    c = F.col(count) if isinstance(count, str) else count
    return F.concat(name_text(airline), F.lit(": "), c.cast("string"), F.lit(" flights"))


def pair_line(airline: str | Column, airport: str | Column, mean: str | Column) -> Column:
    """``<AirlineDesc> to <DestAirportDesc>: <mean> min (avg)``; null when the mean is null."""
    m = F.col(mean) if isinstance(mean, str) else mean
    return F.concat(
        name_text(airline), F.lit(" to "), name_text(airport), F.lit(": "), two_decimals(m), F.lit(" min (avg)")
    )
