"""Version selection: keep one row per key by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order that picks the current version of a referral record: latest load,
# then latest status change, then the greater status text.
def current_version_order() -> list[Column]:
    return [F.col("loaded_at").desc(), F.col("status_ts").desc(), F.col("status").desc_nulls_last()]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row per key under ``order``.

    Planned as a ``row_number() = 1`` window, which Spark turns into a
    group-limit applied before and after the shuffle on ``keys``, so only
    the winning candidates of each map task cross the network.
    """
    if not order:
        raise ValueError("keep_first needs an explicit order")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_enrolments(enrolments: DataFrame) -> DataFrame:
    """The current version of every referral record, one row per enrolment_id."""
    return keep_first(enrolments, ["enrolment_id"], current_version_order())
