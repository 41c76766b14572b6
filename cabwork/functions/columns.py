"""Scalar column functions: casts, periods, labels and the trip key.

All of them are compositions of built-in Spark expressions, so they stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes and their descriptions; any other code (or NULL) has none.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

NUMERIC_TYPE = "decimal(38,9)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_integer(c: str | Column) -> Column:
    """Integer value of a number: fractions round half away from zero."""
    c = _col(c)
    return F.round(c, 0).cast("bigint")


def to_numeric(c: str | Column) -> Column:
    """Exact decimal(38,9) of a number, rounded to nine places."""
    return _col(c).cast(NUMERIC_TYPE)


def to_timestamp_ntz(c: str | Column) -> Column:
    """Wall-clock timestamp without a zone."""
    return _col(c).cast("timestamp_ntz")


def day_start(c: str | Column) -> Column:
    """Midnight of the timestamp's calendar day, still a timestamp_ntz."""
    return _col(c).cast("date").cast("timestamp_ntz")


def month_start(c: str | Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def payment_type_description(c: str | Column) -> Column:
    """Text of a payment code; NULL for unknown codes and NULL input."""
    c = _col(c)
    expr = None
    for code, text in PAYMENT_TYPES.items():
        expr = (F.when(c == code, F.lit(text)) if expr is None
                else expr.when(c == code, F.lit(text)))
    return expr


def trip_key(vendor: str | Column, pickup: str | Column) -> Column:
    """Trip key: lower-case hex MD5 of '<vendor>-<pickup>'.

    Each part is its text form with NULL as the empty string, so a missing
    vendor still yields a key.  The pickup text is 'yyyy-MM-dd HH:mm:ss' with a
    fraction only when it is non-zero, which is Spark's own timestamp text.
    The key is not unique: one vendor can have two pickups at one instant.
    """
    parts = [F.coalesce(_col(vendor).cast("string"), F.lit("")),
             F.coalesce(_col(pickup).cast("string"), F.lit(""))]
    return F.md5(F.concat_ws("-", *parts))


def route_label(pickup_name: str | Column, dropoff_name: str | Column,
                missing: str = "Unknown") -> Column:
    """'<pickup> / <drop-off>' with a missing name shown as ``missing``."""
    return F.concat_ws(" / ", F.coalesce(_col(pickup_name), F.lit(missing)),
                       F.coalesce(_col(dropoff_name), F.lit(missing)))


def period_text(month_date: str | Column, fmt: str = "yyyy-MM") -> Column:
    """Text form of a month for file, table and lake names.

    ``fmt`` is a Spark datetime pattern such as 'yyyy-MM', 'yyyy_MM' or 'yyyy'.
    """
    return F.date_format(_col(month_date), fmt)


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_as_instant(c: str | Column) -> Column:
    """The instant whose UTC wall clock equals a timestamp_ntz value.

    Streaming watermarks need zoned timestamps; going through epoch
    microseconds keeps the mapping independent of the session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), _col(c))
    return F.timestamp_micros(micros)


def instant_as_ntz(c: str | Column) -> Column:
    """Inverse of :func:`ntz_as_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
