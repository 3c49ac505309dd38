"""JSON-lines payloads: object detection, field discovery, decoding and contracts.

Every message is parsed once, by ``from_json`` inside the JVM, into a map
from field name to text; all columns are looked up in that map. Values that
are not exactly one JSON object keep their raw text in ``_corrupt_record``
and never block the good lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT_COLUMN = "_corrupt_record"

_OBJECT = "__object"

# The declared transaction record: its required fields, then every field in record order.
CONTRACT_REQUIRED = [
    "transaction_id",
    "customer_id",
    "account_id",
    "amount",
    "currency",
    "merchant_name",
    "merchant_category",
    "event_ts",
    "status",
]
CONTRACT_ORDER = [
    "transaction_id",
    "customer_id",
    "account_id",
    "amount",
    "currency",
    "merchant_name",
    "merchant_category",
    "event_ts",
    "event_timezone",
    "status",
    "payment_channel",
    "risk_score",
]


def json_object(value: Column) -> Column:
    """The fields of ``value`` as text by name; NULL unless it is exactly one JSON object.

    The parser ignores what follows the first complete value. Inside square
    brackets the text must therefore be their only element, and text that could
    close the bracket itself must also be the only member of an object.
    """
    listed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<map<string,string>>")
    only = F.element_at(F.transform(F.array(listed), lambda found: F.when(F.size(found) == F.lit(1), found[0])), 1)
    member = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), "map<string,map<string,string>>")
    return F.when(~value.contains("]") | (F.size(member) == F.lit(1)), only)


def is_json_object(value: Column) -> Column:
    """True when ``value`` is exactly one JSON object (never NULL)."""
    return json_object(value).isNotNull()


def discovered_fields(messages: DataFrame, value_col: str = "value") -> list[str]:
    """Top-level field names seen in any object value, found by a distributed distinct.

    Only the distinct names (the schema, not the data) reach the driver.
    """
    names = messages.select(F.explode(F.map_keys(json_object(F.col(value_col)))).alias("field")).distinct().collect()
    return [r.field for r in names]


def ordered_fields(found: Sequence[str], preferred: Sequence[str]) -> list[str]:
    """``preferred`` names first (in their order, when present), then the others sorted."""
    first = [f for f in preferred if f in found]
    return first + sorted(f for f in found if f not in preferred)


def parse_objects(messages: DataFrame, fields: Sequence[str], value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per message: ``keep`` columns, each field as text, and ``_corrupt_record``.

    Strings are unquoted, numbers their decimal text and objects JSON. Fields
    are NULL and ``_corrupt_record`` holds the raw value when the value is not
    exactly one JSON object. The parse has a projection of its own, so it runs
    once for all fields.
    """
    parsed = messages.withColumn(_OBJECT, json_object(F.col(value_col)))
    return parsed.select(
        *[F.col(c) for c in keep],
        *[F.try_element_at(_OBJECT, F.lit(f)).alias(f) for f in fields],
        F.when(F.col(_OBJECT).isNull(), F.col(value_col)).alias(CORRUPT_COLUMN),
    )


def decode_contract(messages: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Decode against the declared record contract and list missing required fields.

    Text fields given as JSON numbers become their decimal text; risk_score
    becomes a double when numeric (as a number or numeric text), else NULL.
    ``missing_required`` lists absent or null required fields in contract
    order, and is NULL for values that are not one JSON object.
    """
    parsed = messages.withColumn(_OBJECT, json_object(F.col(value_col)))
    fields = {f: F.try_element_at(_OBJECT, F.lit(f)) for f in CONTRACT_ORDER}
    missing = F.array_compact(F.array(*[F.when(fields[f].isNull(), F.lit(f)) for f in CONTRACT_REQUIRED]))
    fields["risk_score"] = fields["risk_score"].try_cast("double")
    return parsed.select(
        *[F.col(c) for c in keep],
        *[fields[f].alias(f) for f in CONTRACT_ORDER],
        F.when(F.col(_OBJECT).isNotNull(), missing).alias("missing_required"),
        F.col(_OBJECT).isNotNull().alias("is_object"),
    )


def new_fields_per_run(
    messages: DataFrame,
    known_columns: Sequence[str],
    run_col: str = "run_id",
    value_col: str = "value",
    id_col: str = "msg_offset",
) -> DataFrame:
    """Fields new to a table, reported once, for the run (in run order) where they first appear.

    ``row_count`` is the number of that run's object messages holding the
    field, even with a null value. All of it is joins and aggregates: no
    loop over runs.
    """
    keys = (
        messages.select(run_col, id_col, F.explode(F.array_distinct(F.map_keys(json_object(F.col(value_col))))).alias("field_name"))
        .where(~F.col("field_name").isin(*known_columns))
    )
    per_run = keys.groupBy(run_col, "field_name").agg(F.count(F.lit(1)).alias("row_count"))
    first = per_run.groupBy("field_name").agg(F.min(run_col).alias(run_col))
    return per_run.join(first, ["field_name", run_col], "inner").select(run_col, "field_name", "row_count")
