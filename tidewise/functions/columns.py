"""Scalar column expressions used across the library."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Serial day number of 1970-01-01 in the proleptic day count used by archive
# matrices (day 1 is 0000-01-01).
EPOCH_DATENUM = 719529
MICROS_PER_DAY = 86_400_000_000

# Characters removed from both ends of a gauge name: the white space that
# Python's str.strip() removes, written as one regular-expression class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Probabilities are clipped to this band before taking log-odds.
PROB_EPS = 1e-6


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so aggregates skip it and comparisons treat it as missing."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_finite(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def datenum_to_timestamp(t: str | Column) -> Column:
    """Serial day number (719529 = 1970-01-01, fraction = time of day) to timestamp_ntz.

    The fraction of a day is turned into microseconds and rounded half to even,
    so a value a few microseconds off the hour stays off the hour.  NULL, NaN
    and infinite day numbers give NULL.
    """
    t = col(t)
    day = F.floor(t)
    micros = F.bround((t - day) * F.lit(float(MICROS_PER_DAY)), 0).cast("long")
    secs = micros.cast("decimal(18,0)") / F.lit(1_000_000)
    stamp = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        (day - F.lit(EPOCH_DATENUM)).cast("int"), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))
    return F.when(is_finite(t), stamp)


def decode_code_points(codes: str | Column) -> Column:
    """Array of Unicode code points to text (any code point, not only Latin-1).

    Each code is written as four big-endian bytes and the whole buffer decoded
    as UTF-32, which keeps the work inside the JVM.
    """
    codes = col(codes)
    hexed = F.transform(codes, lambda c: F.lpad(F.hex(c.cast("long")), 8, "0"))
    return F.when(codes.isNotNull(), F.decode(F.unhex(F.array_join(hexed, "")), "UTF-32"))


def strip_key(name: str | Column) -> Column:
    """Remove leading and trailing white space; case, accents and inner spaces stay."""
    name = col(name)
    return F.regexp_replace(name, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def logit(p: str | Column) -> Column:
    """Log-odds of a probability clipped to [1e-6, 1 - 1e-6]; NULL stays NULL."""
    p = col(p)
    q = F.least(F.greatest(p, F.lit(PROB_EPS)), F.lit(1.0 - PROB_EPS))
    return F.when(p.isNotNull(), F.log(q / (F.lit(1.0) - q)))


def sigmoid(x: str | Column) -> Column:
    x = col(x)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def day_bucket(ts: str | Column) -> Column:
    """The calendar day of a timestamp."""
    return F.to_date(col(ts))


def date_text(d: str | Column) -> Column:
    """A date as yyyy-MM-dd text."""
    return F.date_format(col(d), "yyyy-MM-dd")
