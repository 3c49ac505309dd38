"""Text standardization of transaction payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def blank(c: Column) -> Column:
    """True when the value is NULL or empty after trimming spaces."""
    return F.coalesce(F.trim(c) == F.lit(""), F.lit(True))


def cleaned_transaction_columns() -> dict[str, Column]:
    """The cleaning rules of the transaction payload as named Columns.

    Ids and merchant name lose surrounding spaces; currency is upper-cased
    (defaulting to USD); category is trimmed and lower-cased (defaulting to
    ``unknown``); status and channel are lower-cased (defaulting to
    ``unknown``) but deliberately not trimmed, so ``' approved'`` stays
    distinguishable from ``'approved'``. Empty strings get no default.
    """
    return {
        "transaction_id": F.trim("transaction_id"),
        "customer_id": F.trim("customer_id"),
        "account_id": F.trim("account_id"),
        "merchant_name": F.trim("merchant_name"),
        "currency": F.upper(F.coalesce(F.col("currency"), F.lit("USD"))),
        "merchant_category": F.lower(F.coalesce(F.trim("merchant_category"), F.lit("unknown"))),
        "status": F.lower(F.coalesce(F.col("status"), F.lit("unknown"))),
        "payment_channel": F.lower(F.coalesce(F.col("payment_channel"), F.lit("unknown"))),
        "risk_score": F.col("risk_score").try_cast("double"),
    }


def clean_transaction_fields(df: DataFrame) -> DataFrame:
    """Apply :func:`cleaned_transaction_columns` in one projection."""
    return df.withColumns(cleaned_transaction_columns())
