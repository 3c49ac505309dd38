"""Risk banding and outcome flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds of the risk bands, checked from the top; anything else (NULL included) is 'low'.
HIGH_RISK_FROM = 0.85
MEDIUM_RISK_FROM = 0.60

# Statuses that count as a negative outcome for fraud monitoring.
NEGATIVE_STATUSES = ("declined", "chargeback")


def risk_band(score: Column) -> Column:
    return (
        F.when(score >= F.lit(HIGH_RISK_FROM), F.lit("high"))
        .when(score >= F.lit(MEDIUM_RISK_FROM), F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def is_negative_outcome(status: Column) -> Column:
    """True for declined or chargeback status (exact match), never NULL."""
    return F.coalesce(status.isin(*NEGATIVE_STATUSES), F.lit(False))
