"""Column expressions shared by the transaction, customer and event pipelines.

Every function here returns a ``pyspark.sql.Column`` built only from Spark's
built-in functions, so the expressions stay inside whole-stage code generation
and never leave the JVM.
"""

from tallyforge.functions.money import parse_amount
from tallyforge.functions.text import blank, clean_transaction_fields
from tallyforge.functions.timeparse import event_date_of, event_time_utc, zone_name
from tallyforge.functions.keys import surrogate_key
from tallyforge.functions.risk import is_negative_outcome, risk_band

__all__ = [
    "blank",
    "clean_transaction_fields",
    "event_date_of",
    "event_time_utc",
    "is_negative_outcome",
    "parse_amount",
    "risk_band",
    "surrogate_key",
    "zone_name",
]
