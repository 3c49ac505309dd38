"""Money parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional leading minus, digits, optional point and digits.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

MONEY_TYPE = "decimal(18,2)"


def parse_amount(raw: Column) -> Column:
    """Raw amount text to ``decimal(18,2)``; anything that is not a plain number is NULL.

    Commas are thousands separators and are removed first; surrounding spaces
    are allowed. The cast rounds half up, and values needing more than 16
    integer digits overflow to NULL because ``try_cast`` is used (ANSI mode
    would raise on a plain cast).
    """
    text = F.trim(F.regexp_replace(raw.cast("string"), ",", ""))
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(MONEY_TYPE))
