"""Cut a feed into monthly batches by its ingest date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ingest_months(df: DataFrame, date_col: str = "bronze_ingest_date") -> list[str | None]:
    """The distinct ingest months in order, None first for rows without a date.

    Only the month labels (one per calendar month) reach the driver.
    """
    rows = df.select(F.substring(date_col, 1, 7).alias("month")).distinct().orderBy("month").collect()
    return [row.month for row in rows]


def rows_of_month(df: DataFrame, month: str | None, date_col: str = "bronze_ingest_date") -> DataFrame:
    """The rows of one label of :func:`ingest_months`; the prefix filter reaches the Parquet scan."""
    date = F.col(date_col)
    return df.where(date.isNull() if month is None else date.startswith(month))
