"""Parsing raw request text into typed values without failing the job.

Under ANSI mode a plain cast of bad text raises; every parser here yields NULL
instead, so invalid requests become rejected rows with reasons.  All parsers
are built-in expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: White space removed by trimming: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\f\r"
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

#: A plain signed decimal number: no exponent, currency sign or group separator.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
#: A signed whole number.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
#: Digits only, as in a row id.
DIGITS = r"^[0-9]+$"
#: An ISO calendar date.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

#: Money amounts must stay below this absolute value (DECIMAL(10,2)).
MONEY_LIMIT = 100_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text without outer white space (NULL stays NULL); a character-set trim, no regex."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def squeezed(c: Column | str) -> Column:
    """Trimmed, with every inner run of white space replaced by one space."""
    return F.regexp_replace(trimmed(c), f"{WHITESPACE_CLASS}+", " ")


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or only white space."""
    return F.coalesce(trimmed(c) == F.lit(""), F.lit(True))


def blank_as_null(c: Column | str) -> Column:
    """The trimmed text, or NULL when it is blank."""
    t = trimmed(c)
    return F.when(t != F.lit(""), t)


def decimal_text(c: Column | str, scale: int = 2) -> Column:
    """A plain signed decimal rounded half up to ``scale`` places, else NULL."""
    t = trimmed(c)
    # Half-up rounding depends on one digit beyond the last that stays, so later ones are cut off.
    cut = F.regexp_extract(t, rf"^[+-]?[0-9]*\.?[0-9]{{0,{scale + 1}}}", 0).try_cast(T.DecimalType(38, scale + 1))
    return F.when(t.rlike(PLAIN_DECIMAL), F.round(cut, scale).try_cast(T.DecimalType(38, scale)))


def money_text(c: Column | str) -> Column:
    """A plain signed decimal below :data:`MONEY_LIMIT` in absolute value, as DECIMAL(10,2)."""
    d = decimal_text(c, 2)
    return F.when(F.abs(d) < F.lit(MONEY_LIMIT), d.try_cast(T.DecimalType(10, 2)))


def truncated_int_text(c: Column | str) -> Column:
    """A plain decimal truncated toward zero to an INT, else NULL."""
    t = trimmed(c)
    whole = F.regexp_replace(t, r"^([+-]?)([0-9]*).*$", "$10$2")  # a 0 in front, as there may be no digit
    return F.when(t.rlike(PLAIN_DECIMAL), whole.try_cast(T.IntegerType()))


def whole_number_text(c: Column | str) -> Column:
    """A signed whole number as an INT, else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(T.IntegerType()))


def id_text(c: Column | str) -> Column:
    """Trimmed digits as a BIGINT id, else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(DIGITS), t.try_cast(T.LongType()))


def date_text(c: Column | str) -> Column:
    """A trimmed ISO date that exists on the calendar, else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def date_or_today(c: Column | str, today: dt.date) -> Column:
    """Like :func:`date_text`, but NULL or blank text means ``today``."""
    return F.when(is_blank(c), F.lit(today)).otherwise(date_text(c))


def reasons(*checks: tuple[Column, str]) -> Column:
    """Join the messages of the failed checks with '; ', or NULL when none failed.

    Each check is ``(failed, message)``; a NULL ``failed`` counts as passed.
    """
    flagged = F.array(*[F.when(failed, F.lit(message)) for failed, message in checks])
    joined = F.concat_ws("; ", F.array_compact(flagged))
    return F.when(joined != F.lit(""), joined)
