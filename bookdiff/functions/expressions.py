"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM under whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bookdiff import schemas as S

PCT_TYPE = S.PCT


# Characters removed from both ends of text values.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_text(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def canonical_status(c: Column | str) -> Column:
    """Trimmed status; a known status matched ignoring case takes its canonical form.

    Nearly all statuses are canonical already, so that is checked before any text is changed.
    """
    status = F.col(c) if isinstance(c, str) else c
    trimmed = strip_text(status)
    known = F.create_map(*[F.lit(text) for name in S.STATUSES for text in (name.lower(), name)])
    return F.when(status.isin(*S.STATUSES), status).otherwise(F.coalesce(F.try_element_at(known, F.lower(trimmed)), trimmed))


def open_value(qty: Column | str = "open_qty", price: Column | str = "unit_price") -> Column:
    """Exact open value of a line, open quantity times unit price (decimal(37,8))."""
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def money(c: Column) -> Column:
    """Narrow to decimal(18,4), rounding half away from zero."""
    return c.cast(S.MONEY)


def total_difference(a: Column, b: Column) -> Column:
    """a - b for two decimal(38,8) totals without losing the eighth place.

    Spark widens the difference of two decimal(38,8) values past 38 digits and
    then drops a fractional digit; casting both to decimal(37,8) first keeps
    the result at decimal(38,8).
    """
    return (a.cast("decimal(37,8)") - b.cast("decimal(37,8)")).cast(S.TOTAL)


def percent_change(change: Column, base: Column) -> Column:
    """change / base * 100 as decimal(6,2), rounded half away from zero, exactly.

    In hundredths of a percent the rounded size is the whole part of
    (20000|change| + |base|) / (2|base|), a division without remainder that no
    rounding can move.  Null when the base is zero or null, and null beyond
    +/-9999.99 instead of failing the job.

    Every step is used once: Spark repeats the code of a shared step inside a
    condition, and the JVM never compiles a method that grows too long.
    """
    size, whole = F.abs(change), F.abs(base)
    hundredths = F.call_function("div", size * F.lit(20000) + whole, whole * F.lit(2))
    unit = F.when((change < 0) != (base < 0), F.lit(Decimal("-0.01"))).otherwise(F.lit(Decimal("0.01")))
    return F.when(size < whole * F.lit(100), hundredths.cast("decimal(8,0)") * unit).try_cast(PCT_TYPE)


def percent_change_double(change: Column, base: Column) -> Column:
    """Unrounded percent change as a double; null on a zero base."""
    ratio = F.try_divide(change.cast("decimal(22,4)") * F.lit(100), base)
    return ratio.cast("double")


def differs(a: Column, b: Column) -> Column:
    """Null-safe inequality that is never null."""
    return ~a.eqNullSafe(b)


def month_start(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def week_start(c: Column | str) -> Column:
    """Monday of the week holding the date."""
    return F.date_trunc("week", F.col(c) if isinstance(c, str) else c).cast("date")


def measure_difference(cur: Column, prev: Column) -> Column:
    """cur - prev as decimal(18,4)."""
    return money(cur - prev)


def fulfilled_value(cur_qty: Column, prev_qty: Column, prev_price: Column) -> Column:
    """Open-quantity change valued at the previous unit price, at 4 places."""
    return money((cur_qty - prev_qty) * prev_price)


def status_changed(cur: Column, prev: Column) -> Column:
    """True when the statuses differ; never null."""
    return differs(cur, prev)


def significance_flag(value_change: Column, status_moved: Column, threshold=S.SIGNIFICANT_VALUE) -> Column:
    """A value change strictly above the threshold, or a status change."""
    return (F.abs(value_change) > F.lit(threshold)) | status_moved


def same_month(c: Column | str, as_of) -> Column:
    """The date falls in the calendar month of ``as_of``."""
    return month_start(c) == F.trunc(F.lit(as_of), "month")
