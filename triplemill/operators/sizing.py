"""Scale the partition count with the row count for aggregations with nearly as many groups as rows.

By default, Spark partially aggregates whatever each task scans or joins. Triples compress so well, and joins fan out
so much, that this builds a hash table of many millions of rows, which barely reduces the data and spills.
Repartitioning by the key first replaces the aggregation's own shuffle and bounds the number of rows per task.
"""

import math

from pyspark.sql import DataFrame

from triplemill import settings
from triplemill.operators.keys import Keys, key_list

# Up to this many partitions (the default bypass merge threshold), Spark writes a shuffle without buffering and
# spilling its rows. That justifies tasks of a few times the usual size.
_UNBUFFERED_TASKS, _MOST_OVERLOAD = 200, 4


def repartition_for_grouping(
    frame: DataFrame, keys: Keys, row_count: int | None = None
) -> DataFrame:
    """Repartition for grouping by ``keys`` or a superset of them. Input that fits one task is returned unchanged.

    ``row_count`` is the approximate number of rows to be grouped; if omitted, the DataFrame is counted.
    """
    spark = frame.sparkSession
    num_partitions = math.ceil(
        (frame.count() if row_count is None else row_count) / settings.task_rows(spark)
    )
    if num_partitions <= 1:
        return frame
    num_partitions = max(
        min(num_partitions, _UNBUFFERED_TASKS),
        math.ceil(num_partitions / _MOST_OVERLOAD),
    )
    return frame.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *key_list(keys)
    )


def distinct_rows(frame: DataFrame, row_count: int | None = None) -> DataFrame:
    """Deduplicate rows in partitions of bounded size. See :func:`repartition_for_grouping` for ``row_count``."""
    return repartition_for_grouping(frame, frame.columns, row_count).distinct()
