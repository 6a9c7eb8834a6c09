"""Ranking and running aggregates over window partitions that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplemill.operators.joins import skew_join
from triplemill.operators.staging import stage

Order = Sequence[Column | str]


def top_per_group(
    rows: DataFrame, group_by: str | list[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in the added ``place`` column.

    Spark also applies the window limit on the map side, so a large group is never sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(F.col("place") <= limit)


def _running_aggregate(
    rows: DataFrame,
    column: str,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    order_by: Order,
    group_by: Sequence[str],
) -> DataFrame:
    """Replace ``column`` with its running aggregate.

    Rows are range-partitioned in sort order. Each partition computes a local running aggregate and combines it with
    the total of all preceding partitions, which comes from a summary with one row per group and partition.
    """
    partitioned = rows.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    staged = stage(partitioned, "ranges").frame
    keys = ["_range", *group_by]
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = staged.groupBy(keys).agg(aggregate(column).alias("_total"))
    preceding_totals = totals.select(
        *keys, aggregate("_total").over(preceding_window).alias("_carried")
    )
    running_window = (
        Window.partitionBy(keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = skew_join(
        staged.withColumn(column, aggregate(column).over(running_window)),
        preceding_totals,
        keys,
    )
    return joined.withColumn(column, combine(F.col(column), F.col("_carried"))).select(
        rows.columns
    )


def running_sum(
    rows: DataFrame, column: str, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``column`` with its cumulative sum within each group, including the current row."""
    return _running_aggregate(
        rows,
        column,
        F.sum,
        lambda x, offset: x + F.zeroifnull(offset),
        order_by,
        group_by,
    )


def running_min(
    rows: DataFrame, column: str, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Replace ``column`` with its cumulative minimum within each group, including the current row."""
    return _running_aggregate(rows, column, F.min, F.least, order_by, group_by)


def with_row_number(
    rows: DataFrame, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``rank`` column with the 1-based row number within each group. Scales to groups of any size."""
    return running_sum(rows.withColumn("rank", F.lit(1)), "rank", order_by, group_by)
