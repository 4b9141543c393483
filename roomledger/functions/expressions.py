"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, whatever the session
    time zone: differences of two are the time that a wall clock shows between them."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.date_diff(c.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    minutes = (days * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def dec(value: Decimal | str | int) -> Column:
    """An exact decimal literal with the value's own precision and scale."""
    return F.lit(Decimal(str(value)))


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month of a wall-clock timestamp.

    ``trunc`` on the date keeps the value zone-free, unlike ``date_trunc``,
    which returns a session-zone timestamp.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(c.cast("date"), "month").cast("timestamp_ntz")


def quarter_start(d: Column | str) -> Column:
    """First day of the calendar quarter, as a date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c.cast("date"), "quarter")


def is_live(status: Column | str = "status", rules: VenueRules = RULES) -> Column:
    """A booking is live when its status is known and not exactly the cancelled marker."""
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(c != F.lit(rules.canceled_status), F.lit(False))


def fiscal_period(ts: Column | str, rules: VenueRules = RULES) -> Column:
    """Current label from the cutoff on, prior label otherwise (NULL included)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.when(c >= ntz(rules.cutoff), F.lit(rules.current_label)).otherwise(
        F.lit(rules.prior_label)
    )


def fiscal_year_start(month: Column | str) -> Column:
    """First day of the July-to-June year holding a month (as a date)."""
    c = F.col(month) if isinstance(month, str) else month
    d = c.cast("date")
    start_year = F.when(F.month(d) >= 7, F.year(d)).otherwise(F.year(d) - 1)
    return F.make_date(start_year, F.lit(7), F.lit(1))


def round_money(value: Column, scale: int = 2) -> Column:
    """Decimal rounding half away from zero (``round``, not banker's ``bround``)."""
    return F.round(value, scale)


def net_of_tax(amount: Column, rules: VenueRules = RULES) -> Column:
    """Tax-free share of a taxed amount, to cents, in exact decimal arithmetic."""
    return round_money(amount / dec(rules.divisor)).cast("decimal(10,2)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL on a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(" "))


def sum_or_zero(c: Column, type_: str = "decimal(20,2)") -> Column:
    """Sum that is 0 rather than NULL over no (or only NULL) values."""
    return F.coalesce(F.sum(c), F.lit(0).cast(type_)).cast(type_)


def sum_in_cents(c: Column | str) -> Column:
    """Exact sum of a ``decimal(10,2)`` amount, added up as whole cents.

    While rows are shuffled, a sum of cents takes 8 bytes in each, a sum of decimals
    32. That counts where groups are nearly as many as rows.
    """
    amount = F.col(c) if isinstance(c, str) else c
    cents = F.sum((amount * F.lit(100)).cast("bigint"))
    return (cents.cast("decimal(20,0)") * dec("0.01")).cast("decimal(20,2)")


def row_digest(columns: Sequence[str]) -> Column:
    """16 bytes that stand for the values of ``columns``: the first half of a SHA-256 hash.

    Equal rows (NULLs equal) share a digest and different rows do not, so rows can be
    compared across tasks without moving them whole. Each value is hashed with its
    length in front and NULL as ``-``, so values never run into each other.
    """
    values = []
    for name in columns:
        text = F.col(name).cast("string")
        with_length = F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        values.append(F.coalesce(with_length, F.lit("-")))
    return F.unhex(F.left(F.sha2(F.concat(*values), 256), F.lit(32)))
