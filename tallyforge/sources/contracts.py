"""Declared record contracts: the fields that each kind of record has, whether it comes as JSON or as columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.sources.json_lines import CONTRACT_ORDER, CONTRACT_REQUIRED


class Field(NamedTuple):
    name: str
    required: bool = True


CONTRACTS: dict[str, list[Field]] = {
    "transaction": [Field(name, name in CONTRACT_REQUIRED) for name in CONTRACT_ORDER],
    "customer": [Field(name) for name in ("customer_id", "full_name", "segment", "country_code", "email", "record_id")],
    "event": [Field(name) for name in ("event_id", "event_name", "customer_id", "device_id", "event_ts")],
}


def missing_fields(records: DataFrame, source: str, contract: str, values: dict[str, Column]) -> DataFrame:
    """One row per field of ``contract``: how many ``records`` there are, and in how many the field is absent or null.

    ``values`` says where a record keeps its fields; what isn't there is missing in every record. Empty text is present. All fields are
    counted in one scan, and a source without records has zeros.
    """
    fields = CONTRACTS[contract]
    missing = [F.count_if(values.get(f.name, F.lit(None)).isNull()).alias(f"m{i}") for i, f in enumerate(fields)]
    counts = records.agg(F.count(F.lit(1)).alias("records"), *missing)
    rows = [
        F.struct(
            F.lit(source).alias("source_name"),
            F.lit(f.name).alias("field_name"),
            F.lit(contract).alias("contract_name"),
            F.lit(f.required).alias("is_required"),
            F.col("records").alias("record_count"),
            F.col(f"m{i}").alias("missing_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))
