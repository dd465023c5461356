"""Long metric rows: ``(metric, value decimal(38,4), available, reason)``.

A metric job computes all of its aggregates in one ``agg`` and then turns the single
aggregate row into one output row per metric with ``inline``.  A metric that cannot be
computed keeps its row with a null value, ``available = false`` and a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import METRIC_VALUE

METRIC_SCHEMA = "metric string, value decimal(38,4), available boolean, reason string"


@dataclass
class Metric:
    """One metric: its value column and an optional reason column (null = available)."""

    name: str
    value: Column
    reason: Column | None = None

    @classmethod
    def unavailable(cls, name: str, reason: str) -> "Metric":
        return cls(name, F.lit(None).cast(METRIC_VALUE), F.lit(reason))

    def zero_denominator_when_null(self) -> "Metric":
        """A null value without another reason means the denominator was zero."""
        base = self.reason if self.reason is not None else F.lit(None).cast("string")
        reason = F.coalesce(base, F.when(self.value.isNull(), F.lit("zero_denominator")))
        return Metric(self.name, self.value, reason)

    def struct(self) -> Column:
        reason = self.reason if self.reason is not None else F.lit(None).cast("string")
        value = F.when(reason.isNull(), self.value.cast(METRIC_VALUE))
        return F.struct(
            F.lit(self.name).alias("metric"),
            value.cast(METRIC_VALUE).alias("value"),
            reason.isNull().alias("available"),
            reason.cast("string").alias("reason"),
        )


def metric_rows(aggregated: DataFrame, metrics: list[Metric], keep: list[str] | None = None) -> DataFrame:
    """Explode one aggregate row (or one row per group in ``keep``) into metric rows."""
    keep = keep or []
    packed = aggregated.select(*keep, F.array(*[m.struct() for m in metrics]).alias("_m"))
    return packed.select(*keep, F.inline("_m"))


def single_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row: a union, then one tiny aggregate.

    Each input contributes its own columns; the others are null in its row, so ``max``
    picks the one value of every column.
    """
    combined = frames[0]
    for f in frames[1:]:
        combined = combined.unionByName(f, allowMissingColumns=True)
    return combined.agg(*[F.max(c).alias(c) for c in combined.columns])
