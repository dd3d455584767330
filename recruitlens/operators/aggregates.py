"""Distinct counts without row copies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_counts(df: DataFrame, dims: Sequence[str], entity: str,
                    conditions: Mapping[str, Column], total: str | None = "referrals") -> DataFrame:
    """Distinct non-NULL ``entity`` values per group, overall and under each condition.

    Planned as two aggregations: one row per group and entity carrying
    whether any of its rows met each condition, then counts per group. Both
    levels aggregate partially before their shuffle, and a hot group only
    reaches one task as already-reduced rows. Several ``count(DISTINCT)``
    expressions in one aggregate would instead copy every row once per
    expression.
    """
    names = list(conditions)
    present = df.where(F.col(entity).isNotNull())
    if names:
        per_entity = present.groupBy(*dims, entity).agg(
            *[F.bool_or(F.coalesce(c, F.lit(False))).alias(n) for n, c in conditions.items()])
    else:
        per_entity = present.select(*dims, entity).distinct()
    aggs = [F.count_if(F.col(n)).alias(n) for n in names]
    if total:
        aggs.insert(0, F.count(F.lit(1)).alias(total))
    return per_entity.groupBy(*dims).agg(*aggs)
