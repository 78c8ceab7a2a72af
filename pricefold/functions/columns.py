"""Scalar column expressions built only from Spark's native functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricefold.schema import MONTH_NAMES

# A cased letter has distinct upper- and lower-case forms (categories Lu, Ll, Lt).
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
# Zero-width split point: a cased letter that follows any character that is not one.
_WORD_START = rf"(?<=[^{_CASED}])(?=[{_CASED}])"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_nan(c: Column | str) -> Column:
    """True for NaN, false for numbers, null for null."""
    return F.isnan(_col(c))


def nan_to_null(c: Column | str) -> Column:
    """Treat NaN as missing, so that averages skip it like a null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def month_name(month_num: Column | str) -> Column:
    """Full English month name for a month number 1..12 (null stays null), locale independent.

    ``get`` is zero-based and gives null for a null index; ``element_at``
    would not.
    """
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return F.get(names, _col(month_num) - 1)


def calendar_columns(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``year``, ``month_num`` and ``month`` (English name) from a date column."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "year": F.year(d),
            "month_num": F.month(d),
            "month": month_name(F.month(d)),
        }
    )


def title_case(c: Column | str) -> Column:
    """Title-case a string the way report titles show it.

    Every cased letter that starts the string or follows a character that is
    not a cased letter is title-cased; every other cased letter is lower-cased.
    So ``tomato big(hill)`` becomes ``Tomato Big(Hill)``.  The string is split
    at word starts, each piece's first character is title-cased, and the
    pieces are joined again, all in the JVM.
    """
    pieces = F.split(_col(c), _WORD_START)
    titled = F.transform(
        pieces,
        lambda p: F.concat(F.initcap(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(titled, "")


def delay_days(quote_date: Column | str, arrived_at: Column | str) -> Column:
    """Whole days from the start (00:00 UTC) of a date to a timestamp, rounded down.

    Computed on epoch microseconds, so it is independent of the session time
    zone, and with a floor division, so early arrivals give negative values.
    """
    start = F.unix_date(_col(quote_date)).cast("long") * F.lit(_MICROS_PER_DAY)
    elapsed = F.unix_micros(_col(arrived_at)) - start
    day = F.lit(_MICROS_PER_DAY)
    return ((elapsed - F.pmod(elapsed, day)) / day).cast("int")
