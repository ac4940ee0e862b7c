"""Parsing of raw text ids such as ``USER123`` into integer entity numbers.

Every function returns a Column expression, so parsing runs inside Spark's
generated code on whole tables. Numbers above the 32-bit range become NULL
through ``try_cast`` instead of failing the job.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of the entity ids found in department files.
USER = "USER"
PRODUCT = "PRODUCT"
MERCHANT = "MERCHANT"
STAFF = "STAFF"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_pattern(prefix: str) -> str:
    """Whole-value pattern: the prefix, one or more ASCII digits, nothing else.

    ``\\z`` anchors at the very end; ``$`` would also accept a final newline.
    """
    return "^" + re.escape(prefix) + r"[0-9]+\z"


def is_valid_key(c: Column | str, prefix: str) -> Column:
    """True when the value is exactly ``prefix`` followed by ASCII digits."""
    return _col(c).rlike(strict_pattern(prefix))


def strict_id(c: Column | str, prefix: str) -> Column:
    """The number of an id that is exactly prefix + digits, else NULL.

    ``USER007`` gives 7, ``USER7x`` and ``user7`` give NULL.
    """
    col = _col(c)
    digits = F.substring(col, len(prefix) + 1, 1 << 30)
    return F.when(is_valid_key(col, prefix), digits.try_cast("int"))


def lenient_id(c: Column | str, prefix: str) -> Column:
    """Digits after the first place where the prefix is followed by a digit.

    ``USER7x`` gives 7 and ``STAFF3.0`` gives 3; no match gives NULL.
    """
    digits = F.regexp_extract(_col(c), re.escape(prefix) + "([0-9]+)", 1)
    return digits.try_cast("int")


def first_number(c: Column | str) -> Column:
    """First maximal run of ASCII digits as an int; NULL without digits.

    ``CAMPAIGN0042`` gives 42, ``a1b2`` gives 1, ``CMP-7-2023`` gives 7.
    """
    return F.regexp_extract(_col(c), "([0-9]+)", 1).try_cast("int")


def has_digit(c: Column | str) -> Column:
    return _col(c).rlike("[0-9]")
