"""Ordered validation rules: the first failing rule names the reject reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_failing_rule(rules: Sequence[Rule]) -> Column:
    """Reason of the first rule whose failure condition holds, NULL when all pass.

    Each rule is ``(reason, fails)``; ``fails`` must be a non-NULL boolean.
    The chain is one ``CASE WHEN`` so the whole rule list is a single
    codegen'd expression.
    """
    if not rules:
        return F.lit(None).cast("string")
    reason, fails = rules[0]
    chain = F.when(fails, F.lit(reason))
    for reason, fails in rules[1:]:
        chain = chain.when(fails, F.lit(reason))
    return chain
