"""Exact money arithmetic and calendar helpers as JVM-side column expressions.

Spark divides decimals to a fixed scale before rounding, which can round twice and
flip a result that sits near a half. Ratios here are rounded once, from the exact
quotient, with integer arithmetic on decimals:

    round(f * n / d, k) = sign(n * d) * ((2 * |n| * f * 10^k + |d|) div (2 * |d|)) / 10^k

which is rounding half away from zero. Comparisons against a mean cross-multiply
instead of dividing.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import TOTAL


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """quantity times the price charged on the line, exact; null if either is null."""
    return col(quantity).cast(T.DecimalType(10, 0)) * col(unit_price)


def line_cents(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """The line amount in cents, an exact decimal with room for sums far beyond the range of
    a long."""
    return col(quantity).cast(T.DecimalType(10, 0)) * (col(unit_price) * F.lit(100)).cast(T.DecimalType(12, 0))


def money_from_cents(cents: Column | str) -> Column:
    """A sum of cents back to money, decimal(38,2)."""
    return (col(cents).cast(T.DecimalType(36, 0)) * F.lit(Decimal("0.01")).cast(T.DecimalType(2, 2))).cast(TOTAL)


def total(c: Column | str) -> Column:
    """Widen a money sum to decimal(38,2)."""
    return col(c).cast(TOTAL)


def exact_round_ratio(numerator: Column | str, denominator: Column | str, places: int, factor: int = 1) -> Column:
    """round(factor * numerator / denominator, places), half away from zero, from the
    exact quotient. Null when either side is null or the denominator is 0. The result
    is ``decimal(38, places)``."""
    n = col(numerator).cast(T.DecimalType(38, 2))
    d = col(denominator).cast(T.DecimalType(38, 2))
    scale = int(Decimal(factor) * (Decimal(10) ** places))
    num = F.abs(n) * F.lit(2 * scale).cast(T.DecimalType(20, 0)) + F.abs(d)
    den = F.abs(d) * F.lit(2).cast(T.DecimalType(1, 0))
    # `div` on decimals is exact integer division and returns a long.
    magnitude = F.call_function("div", num, den)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-places)).cast(T.DecimalType(places + 1, places))
    result = (signed.cast(T.DecimalType(20, 0)) * unit).cast(T.DecimalType(38, places))
    null = F.lit(None).cast(T.DecimalType(38, places))
    return F.when(d.isNull() | (d == 0) | n.isNull(), null).otherwise(result)


def exact_round_mean(total_col: Column | str, count_col: Column | str, places: int = 2) -> Column:
    """Mean total/count rounded half away from zero from the exact value; null if
    count is 0."""
    return exact_round_ratio(total_col, col(count_col).cast(T.DecimalType(38, 0)), places)


def above_mean(value: Column | str, group_total: Column | str, group_count: Column | str) -> Column:
    """value > group_total / group_count, exactly, by cross-multiplying."""
    return col(value) * col(group_count).cast(T.DecimalType(20, 0)) > col(group_total)


def month_start(date_col: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col(date_col), "month")


def month_label(month_col: Column | str) -> Column:
    """English month label such as 'Jan 2024'."""
    return F.date_format(col(month_col), "MMM yyyy")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def exact_round_sql(numerator: str, denominator: str, places: int, factor: int = 1) -> str:
    """The same rounding as ``exact_round_ratio`` written for DuckDB SQL, on cent
    values held as HUGEINT, for checking reports against an independent engine."""
    f = factor * 10**places
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    n = f"(({numerator}) * 100)::HUGEINT"
    d = f"(({denominator}) * 100)::HUGEINT"
    return (
        f"(CASE WHEN ({denominator}) IS NULL OR ({denominator}) = 0 OR ({numerator}) IS NULL THEN NULL "
        f"ELSE (sign({n}) * sign({d}) * ((2 * abs({n}) * {f} + abs({d})) // (2 * abs({d}))) * {unit})"
        f"::DECIMAL(38,{places}) END)"
    )
