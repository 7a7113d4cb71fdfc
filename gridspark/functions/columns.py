"""Column expressions shared by the operators.

All helpers return ``Column`` objects, so they stay inside whole-stage codegen
and never leave the JVM.  Divisions go through ``try_divide`` because ANSI
mode is on: a zero denominator gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridspark.functions import domain


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim every kind of outer white space, not only blanks."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def locale_number_text(c: str | Column) -> Column:
    """Trimmed text with a decimal comma turned into a point; NA and empty give null."""
    t = F.translate(strip_ws(c), ",", ".")
    return F.when((t == "") | (F.upper(t) == "NA"), F.lit(None).cast("string")).otherwise(t)


def parse_locale_double(c: str | Column) -> Column:
    """Double from hand-typed text; null for NA or empty, and for text that is no number."""
    t = locale_number_text(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_bad_locale_number(c: str | Column) -> Column:
    """True when the text is neither a number nor a null marker."""
    t = locale_number_text(c)
    return t.isNotNull() & ~t.rlike(NUMBER_PATTERN)


def month_number(label: str | Column) -> Column:
    """1..12 for a month abbreviation in any case and with outer spaces; else null."""
    months = F.array(*[F.lit(m.lower()) for m in domain.MONTHS])
    pos = F.array_position(months, F.lower(strip_ws(label)))
    return F.when(pos > 0, pos.cast("int"))


def season_of_month(month: str | Column, n_weeks: int = domain.N_WEEKS) -> Column:
    """Representative week of a month: ceil(month / (12 / n_weeks))."""
    return F.ceil(col(month) / F.lit(12 // n_weeks)).cast("int")


def week_of(ts: str | Column, n_weeks: int = domain.N_WEEKS) -> Column:
    return season_of_month(F.month(col(ts)), n_weeks)


def hour_of_week(ts: str | Column) -> Column:
    """1..168 with hour 1 on Sunday 00:00 (Spark's dayofweek gives Sunday 1)."""
    t = col(ts)
    return (F.lit(24) * (F.dayofweek(t) - 1) + F.hour(t) + 1).cast("int")


def annuity(capex: str | Column, life: str | Column, rate: float = domain.DISCOUNT_RATE) -> Column:
    """Equal yearly payment that repays ``capex`` over ``life`` years at ``rate``.

    A null or non-positive life gives null; a zero rate repays in equal parts.
    """
    c, n = col(capex), col(life).cast("double")
    if rate == 0:
        value = F.try_divide(c, n)
    else:
        value = c * F.lit(rate) / (F.lit(1.0) - F.pow(F.lit(1.0 + rate), -n))
    return F.when(n > 0, value)


def variable_cost(fuel, efficiency, co2_content=None, co2_price=None) -> Column:
    """(fuel + co2_content x co2_price) / efficiency in EUR/MWh; zero efficiency gives null."""
    eff = col(efficiency)
    num = col(fuel) if co2_content is None else col(fuel) + col(co2_content) * col(co2_price)
    return F.when(eff != 0, F.try_divide(num, eff))


def linear_path(x, x1, x2, y1, y2) -> Column:
    """Line through (x1, y1) and (x2, y2), not clamped."""
    return col(y1) + (col(y2) - col(y1)) * (col(x) - col(x1)) / (col(x2) - col(x1))


def exponential_path(x, x1, x2, y1, y2, tau: float = domain.EXPONENTIAL_TAU) -> Column:
    """Exponential decay from y1 at x1 to y2 at x2 with time constant tau; meets both ends."""
    num = F.lit(1.0) - F.exp(-(col(x) - col(x1)) / F.lit(tau))
    den = F.lit(1.0) - F.exp(-(col(x2) - col(x1)) / F.lit(tau))
    return col(y1) - (col(y1) - col(y2)) * num / den


def null_if_any_null(value: Column, probe: Column) -> Column:
    """Aggregate ``value`` unless some ``probe`` in the group is null (R-style NA propagation)."""
    return F.when(F.count_if(probe.isNull()) == 0, value)


def slack_le(lhs: Column, rhs: Column) -> Column:
    return rhs - lhs


def slack_ge(lhs: Column, rhs: Column) -> Column:
    return lhs - rhs


def slack_eq(lhs: Column, rhs: Column) -> Column:
    return -F.abs(lhs - rhs)


def violated(slack: Column, tol: float = domain.VIOLATION_TOLERANCE) -> Column:
    return slack < F.lit(-tol)
