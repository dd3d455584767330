"""Top-k and whole-table ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recruitlens.session import materialize

# monotonically_increasing_id holds the partition above this bit and the row's place in it below.
RANGE_SHIFT = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, numbered from 1.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps
    its best k, one task merges at most k × tasks rows); the numbering window
    then runs over those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row from 1 under ``order``, which should leave no ties.

    A window without partitions would pull the whole table into one task.
    Instead Spark cuts the whole order into ranges of about equal size, at
    sampled rows. Every term of the order takes part in a cut, so rows with
    equal first terms are spread as well. Each range is sorted on its own,
    and its rows are counted on from the end of the ranges before it. The
    sorted rows are written once, which fixes their places.
    """
    place = F.monotonically_increasing_id()
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place))
    placed = placed.withColumn("_range", F.shiftright("_place", RANGE_SHIFT))
    # One row for each range: their number follows the shuffle partitions, not the rows.
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_place") - F.shiftleft("_range", RANGE_SHIFT) + 1
    return (placed.join(F.broadcast(offsets), "_range").withColumn(rank_col, F.col("_offset") + within)
            .drop("_place", "_range", "_offset"))


def rank_within(df: DataFrame, group: str, value: str, tie: str, out: str = "rank") -> DataFrame:
    """Add ``out``: the row number within ``group`` by ``value`` descending, then ``tie`` ascending.

    Equal to ``row_number()`` over that window, but a large group's rows never
    meet in one task: rows are counted per (group, value), each value's offset
    is the count of rows with a larger value in its group (a window over one
    row per group and value), and only rows that share both group and value
    are ordered together. NULL groups and values take part as in the window.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    larger_first = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_last())
    offsets = counts.select(
        F.col(group).alias("_g"), F.col(value).alias("_v"),
        F.coalesce(F.sum("_n").over(larger_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    local = F.row_number().over(Window.partitionBy(group, value).orderBy(F.col(tie).asc_nulls_first()))
    numbered = df.withColumn("_local", local)
    joined = numbered.join(offsets, numbered[group].eqNullSafe(offsets["_g"])
                           & numbered[value].eqNullSafe(offsets["_v"]))
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_g", "_v", "_offset", "_local")

