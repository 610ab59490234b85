"""Lenient number parsing for ids and amounts written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# A decimal number whose value is a whole number, such as 12, 012 or 12.00.
INTEGRAL_PATTERN = r"^[+-]?[0-9]+([.]0*)?\z"
# Plain digits with an optional sign, the common case.
DIGITS_PATTERN = r"^[+-]?[0-9]+\z"
ZERO_FRACTION_PATTERN = r"^[+-]?[.]0+\z"


def parse_integral_id(c: Column) -> Column:
    """Trimmed text read as a decimal number; a whole value gives a bigint.

    ``12``, ``012``, `` 12`` and ``12.0`` all give 12 and ``-1`` gives -1;
    ``12.5``, ``abc`` or a value beyond bigint give null.
    """
    t = F.trim(c)
    whole = F.regexp_extract(t, r"^[+-]?[0-9]+", 0)
    # Plain digits take one pattern test and a cast; only other text goes on
    # to the fraction forms.
    return (F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))
            .when(t.rlike(INTEGRAL_PATTERN), whole.try_cast("bigint"))
            .when(t.rlike(ZERO_FRACTION_PATTERN), F.lit(0).cast("bigint")))


def parse_amount(c: Column, scale: int = 2) -> Column:
    """Trimmed text read as a decimal number, rounded half up to ``scale``.

    A decimal comma, several points, exponents or words give null.
    """
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(f"decimal(18,{scale})"))
