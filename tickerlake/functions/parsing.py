"""Scalar cleaning rules for quote bars, dates, instants and links.

All rules are null-safe and never raise: with ANSI mode on, a plain cast of
a bad number throws, so every parse goes through ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date key: four-digit year, one- or two-digit month and day, optionally
# followed by a time of day that is ignored.
_DAY_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T].*)?$"

# An ISO-8601 instant: date 'T' time, optional fraction of up to six digits,
# then 'Z' or a numeric offset.
_INSTANT_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c) -> Column:
    """Price text -> double: keep only digits and '.', then read the rest.

    Signs, letters, spaces and commas are deleted, so '-5.25' gives 5.25 and
    '15,3542' gives 153542.0; nothing left, a lone '.' or two dots give NULL.
    """
    return F.regexp_replace(_col(c), r"[^0-9.]", "").try_cast("double")


def parse_volume(c) -> Column:
    """Volume text -> bigint: keep only digits; NULL if empty or too large."""
    return F.regexp_replace(_col(c), r"[^0-9]", "").try_cast("bigint")


def parse_day(c) -> Column:
    """Date key text -> date, NULL for impossible dates or other layouts."""
    c = _col(c)
    return F.when(c.rlike(_DAY_SHAPE), c.try_cast("date"))


def parse_instant(c) -> Column:
    """ISO-8601 instant text -> timestamp (UTC), NULL for any other form."""
    c = _col(c)
    return F.when(c.rlike(_INSTANT_SHAPE), c.try_cast("timestamp"))


def day_key(c) -> Column:
    """Date or timestamp -> 'yyyy-MM-dd' text in the session zone (UTC)."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def iso_week_year(c) -> Column:
    """ISO week-numbering year: the calendar year of the week's Thursday."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c)).cast("int")


def week_keys(c, iso_year: bool = False) -> tuple[Column, Column]:
    """(ano, semana) of a day.

    By default ``ano`` is the calendar year while ``semana`` is the ISO week,
    so 2024-12-30 falls in (2024, 1) next to 2024-01-02.  With
    ``iso_year=True`` the pair is the true ISO (week-year, week).
    """
    c = _col(c)
    ano = iso_week_year(c) if iso_year else F.year(c).cast("int")
    return ano.alias("ano"), F.weekofyear(c).cast("int").alias("semana")


def parse_symbol_code(c) -> Column:
    """Share code of a symbol: upper case, without white space around it or ``.SA``."""
    return F.regexp_replace(F.upper(F.trim(_col(c))), r"\.SA$", "")


def url_origin(url) -> Column:
    """Scheme, '://' and host of a URL, without path or trailing slash."""
    return F.regexp_extract(_col(url), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)


def absolute_link(link, origin) -> Column:
    """Keep a link starting with 'http'; otherwise prefix the site origin.

    Nothing is resolved: '//cdn/x' and 'x' both get the origin prepended and
    the test is case-sensitive, so 'httpfoo' stays and 'HTTP://a' does not.
    """
    link = _col(link)
    origin = _col(origin)
    return F.when(link.startswith("http"), link).otherwise(F.concat(origin, link))
