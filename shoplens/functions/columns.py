"""Column-to-column helpers shared by the metric and import jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.contracts import MISSING_LABEL

MONEY = "decimal(38,2)"

# Characters removed by "trim": the Unicode whitespace that Python's str.strip() removes.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: "Column | str") -> Column:
    """Remove leading and trailing whitespace (all Unicode spaces, not only ' ')."""
    return F.btrim(col_or_name(c).cast("string"), F.lit(WHITESPACE))


METRIC_VALUE = "decimal(38,4)"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c: Column | str) -> Column:
    """Status/type normalisation: null becomes '', otherwise trimmed and lower-cased."""
    return F.lower(strip(F.coalesce(col_or_name(c).cast("string"), F.lit(""))))


def status_in(c: Column | str, accepted: Iterable[str]) -> Column:
    return normalize(c).isin(list(accepted))


def identifier(c: Column | str) -> Column:
    """Trimmed identifier text, null when null or blank."""
    trimmed = strip(c)
    return F.when(trimmed != "", trimmed)


def is_blank(c: Column | str) -> Column:
    c = col_or_name(c)
    return c.isNull() | (strip(c) == "")


def visitor_key(user_id: Column | str = "user_id", device_id: Column | str = "device_id") -> Column:
    """'user:<id>' when the user id is present, else 'device:<id>', else null."""
    return F.coalesce(
        F.concat(F.lit("user:"), identifier(user_id)),
        F.concat(F.lit("device:"), identifier(device_id)),
    )


def in_period(c: Column | str, start: str, end: str) -> Column:
    """Half-open period test ``start <= c < end`` on a zone-less timestamp."""
    c = col_or_name(c)
    return (c >= ts_literal(start)) & (c < ts_literal(end))


def ts_literal(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def money(c: Column) -> Column:
    """HALF_UP to cents."""
    return F.round(c, 2)


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col_or_name(c), F.lit(0))


def ratio(num: Column, den: Column, places: int = 4, scale: int | None = None) -> Column:
    """HALF_UP ratio of two exact numbers; null when the denominator is zero.

    The operands are cast to decimals so that no double rounding happens; ``scale`` is
    applied before rounding (cost per mille multiplies by 1000 first).
    """
    # decimal(24,4) operands keep 14 fractional digits in the quotient, so rounding to
    # four places is exact for any realistic denominator.
    n = num.cast("decimal(24,4)")
    if scale is not None:
        n = (n * F.lit(scale).cast("decimal(10,0)")).cast("decimal(24,4)")
    d = den.cast("decimal(24,4)")
    return F.round(F.try_divide(n, F.when(d != 0, d)), places).cast(METRIC_VALUE)


def sorted_joined(values: Column, sep: str = ",") -> Column:
    """Join an array of strings sorted by code point."""
    return F.array_join(F.array_sort(values), sep)


def label_missing(c: Column) -> Column:
    """Replace null/blank normalised values with the '<missing>' label."""
    return F.when(c.isNull() | (c == ""), F.lit(MISSING_LABEL)).otherwise(c)


def key_text(columns: Sequence[str | Column]) -> Column:
    """One text for a tuple of values: equal for equal tuples only, nulls and microseconds included."""
    full_times = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.to_json(F.struct(*columns), full_times)
