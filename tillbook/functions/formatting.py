"""Printable Thai formats for statements: baht amounts, Buddhist-era dates, signed quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.vocabulary import BUDDHIST_ERA_OFFSET, THAI_SHORT_MONTHS, THAI_SHORT_WEEKDAYS

#: Comma thousands groups, at most two decimals, no trailing zeros or bare point.
BAHT_PATTERN = "#,##0.##"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def baht(c: Column | str) -> Column:
    """'฿' then the amount grouped by thousands with at most two decimals (1234.50 -> ฿1,234.5).

    The amount is rounded half up to two places first, so the formatter never
    rounds on its own; a minus sign follows the currency sign.
    """
    rounded = F.round(_col(c), 2)
    return F.concat(F.lit("฿"), F.call_function("format_number", rounded, F.lit(BAHT_PATTERN)))


def thai_short_date(c: Column | str) -> Column:
    """Day, Thai short month and two-digit Buddhist-era year (2026-06-28 -> 28 มิ.ย. 69)."""
    d = _col(c)
    months = F.array(*[F.lit(m) for m in THAI_SHORT_MONTHS])
    year = F.lpad(F.pmod(F.year(d) + F.lit(BUDDHIST_ERA_OFFSET), F.lit(100)).cast("string"), 2, "0")
    return F.concat_ws(" ", F.dayofmonth(d).cast("string"), F.element_at(months, F.month(d)), year)


def signed_quantity(type_col: Column | str, quantity: Column | str) -> Column:
    """'+' for an IN movement and '-' otherwise, then the quantity (OUT 3 -> -3)."""
    sign = F.when(_col(type_col) == F.lit("IN"), F.lit("+")).otherwise(F.lit("-"))
    return F.concat(sign, _col(quantity).cast("string"))


def chart_label(period_start: Column | str, grain: str) -> Column:
    """The caption of a trend point: the year, the Thai short month, or the Thai short weekday of a day."""
    d = _col(period_start)
    if grain == "yearly":
        return F.date_format(d, "yyyy")
    if grain == "monthly":
        return F.element_at(F.array(*[F.lit(m) for m in THAI_SHORT_MONTHS]), F.month(d))
    # dayofweek counts Sunday as 1.
    return F.element_at(F.array(*[F.lit(w) for w in THAI_SHORT_WEEKDAYS]), F.dayofweek(d))
