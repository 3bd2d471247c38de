"""Numbers written with either decimal mark, or abbreviated.

``1.234,5`` and ``1,234.5`` are both 1234.5.  A single mark before exactly three
digits is in doubt: ``15,354`` can be 15.354 or 15354.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IN_DOUBT = r"^[0-9]*[.,][0-9]{3}$"


def _marks_and_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9.,]", "")


def _with_point(kept: Column) -> Column:
    """The number with a point as its decimal mark and no other marks.

    Of two kinds of marks, the last one is the decimal mark.  One kind that
    occurs repeatedly separates thousands.
    """
    both = kept.contains(".") & kept.contains(",")
    return (
        F.when(both & kept.rlike(r"\.[0-9]*$"), F.replace(kept, F.lit(",")))
        .when(both, F.translate(kept, ",.", "."))
        .when(kept.rlike("[.,][0-9]*[.,]"), F.regexp_replace(kept, "[.,]", ""))
        .otherwise(F.translate(kept, ",", "."))
    )


def _double(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(value < float("inf"), value)


def read_price(text: Column) -> Column:
    """Struct of ``value`` (its mark read as decimal), ``whole`` (its marks
    deleted) and ``in_doubt``, whether either can be meant."""
    kept = _marks_and_digits(text)
    return F.struct(
        _double(_with_point(kept)).alias("value"),
        _double(F.regexp_replace(kept, "[.,]", "")).alias("whole"),
        F.coalesce(kept.rlike(_IN_DOUBT), F.lit(False)).alias("in_doubt"),
    )


def settle_price(price: Column, others: Column) -> Column:
    """The reading of ``price`` that lies closer, in ratio, to the first of
    ``others`` that is above 0 and not in doubt; without one, the decimal reading."""
    near = F.get(F.filter(others, lambda p: ~p["in_doubt"] & (p["value"] > 0)), F.lit(0))["value"]
    whole_is_closer = price["in_doubt"] & (F.try_divide(near, price["value"]) > F.try_divide(price["whole"], near))
    return F.when(whole_is_closer, price["whole"]).otherwise(price["value"])


def read_volume(text: Column) -> Column:
    """Whole number of shares, ``12.3K`` being 12300; NULL if unreadable or too large.

    A mark in doubt is decimal before K, M or B, and separates thousands elsewhere.
    """
    unit, kept = F.lower(F.right(text, F.lit(1))), _marks_and_digits(text)
    zeros = F.when(unit == "k", "e3").when(unit == "m", "e6").when(unit == "b", "e9")
    number = F.when(zeros.isNull() & kept.rlike(_IN_DOUBT), F.regexp_replace(kept, "[.,]", "")).otherwise(_with_point(kept))
    return F.concat(number, F.coalesce(zeros, F.lit("e0"))).try_cast("decimal(38,0)").try_cast("bigint")
