"""Reusable column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mixlens.functions.catalog import MONTH_LABELS, NATURE_RANKS

# A number written as text: optional minus, digits, optional fraction.
NUMERIC_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"
# A calendar date written as yyyy-MM-dd.
ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A quarter-hour label 00:00 ... 23:45 and a half-hour label 00:00 ... 23:30.
QUARTER_HOUR_TEXT = r"\A([01][0-9]|2[0-3]):(00|15|30|45)\z"
HALF_HOUR_TEXT = r"\A([01][0-9]|2[0-3]):(00|30)\z"


def no_nan(c: Column) -> Column:
    """A double with NaN turned into NULL, so aggregates skip it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def present(c: Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def kept(df, measure: str = "consommation"):
    """Rows that carry a consumption reading (NaN counts as missing)."""
    return df.filter(present(F.col(measure)))


def parse_date(text: Column, fmt: str = "yyyy-MM-dd", strict: bool = False) -> Column:
    """A date parsed from text, NULL when the text is not a valid date.

    With ``strict`` an invalid date fails the query instead (under ANSI mode,
    Spark's default), for loads that must stop on bad input.
    """
    if strict:
        return F.to_date(text, fmt)
    valid = text.rlike(ISO_DATE_TEXT) if fmt == "yyyy-MM-dd" else F.lit(True)
    return F.when(valid, F.try_to_date(text, fmt))


def trimmed(c: Column) -> Column:
    """Text without white space of any kind at either end."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def numeric_text(c: Column, trim: bool = True) -> Column:
    """The number written in a text measure, NULL for 'ND', blanks or other text."""
    t = trimmed(c) if trim else c
    return F.when(t.rlike(NUMERIC_TEXT), t.cast("double"))


def is_numeric_text(c: Column, trim: bool = False) -> Column:
    t = trimmed(c) if trim else c
    return F.coalesce(t.rlike(NUMERIC_TEXT), F.lit(False))


def nature_rank(c: Column) -> Column:
    """Finality of a data status: definitive 3, consolidated 2, real time 1, other 0."""
    expr = F.lit(0)
    for label, rank in NATURE_RANKS:
        expr = F.when(c == label, F.lit(rank)).otherwise(expr)
    return expr


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator to two decimals, halves to even; NULL when the divisor is 0."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.rint(ratio * F.lit(100.0)) / F.lit(100.0)


def month_label(month: Column) -> Column:
    """French abbreviation of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), month.cast("int"))


def to_twh(total_mw: Column, step_hours: float = 0.5, divisor: float = 1e6) -> Column:
    """Summed MW readings to energy: times the reading step in hours, then to TWh."""
    return total_mw * F.lit(step_hours) / F.lit(divisor)
