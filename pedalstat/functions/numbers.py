"""Strict number conversions for text fields.

Conversions never raise: text that is not a number gives null, so a bad field
marks its row invalid instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, nothing else (no blanks, no decimals).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# A decimal number with optional fraction and exponent, nothing else.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def strict_int(text: Column) -> Column:
    """32-bit INT from an optional sign plus digits; null otherwise or on overflow.

    ``'+7'`` and ``'007'`` give 7; ``''``, ``' 7'``, ``'3.0'`` and ``'2147483648'``
    give null. Spark's own cast trims blanks, hence the pattern guard.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def strict_double(text: Column) -> Column:
    """DOUBLE from a plain decimal number with optional exponent; null otherwise.

    No range check: ``'-2.4E-4'``, ``'51'`` and ``'51.500000'`` all parse. Padded
    text, ``NaN`` and ``Infinity`` are refused.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
