"""Numbers hidden in text: money, percentages and digit strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def currency_to_decimal(c: Column | str, symbols: str = "$,") -> Column:
    """``$1,250.00`` -> 1250.00 as ``decimal(18,2)``; unparseable text is NULL.

    Every character of ``symbols`` (currency sign and thousands separator) is
    removed before reading the rest as an exact decimal.  ``try_cast`` keeps
    the result NULL rather than failing under ANSI mode.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, symbols, "").try_cast(MONEY_TYPE)


def legacy_currency_to_long(c: Column | str) -> Column:
    """Pre-migration money parsing: drop ``$`` only and keep the whole-number part.

    A thousands comma makes the value NULL and cents are cut off.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, "$", "").try_cast("decimal(38,6)").try_cast("bigint")


def percent_to_long(c: Column | str) -> Column:
    """``95%`` -> 95: drop ``%``, read a number and keep its whole part."""
    c = F.col(c) if isinstance(c, str) else c
    return F.translate(c, "%", "").try_cast("decimal(38,6)").try_cast("bigint")


def digits_to_int(c: Column | str) -> Column:
    """Keep only the ASCII digits and read them as an int.

    ``1012 AB`` -> 1012, ``02134`` -> 2134, ``94103-1234`` -> 941031234; no
    digit left, or a number beyond the int range, gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, "[^0-9]", "").try_cast("int")
