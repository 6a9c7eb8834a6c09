"""Hash-prefixed join and grouping keys that are cheap to sort.

Spark sorts by the first eight bytes of the first key and compares whole rows only on a tie. Nearly all IRIs start
with ``<http://``, so sorting by a term ties every time and is about ten times slower. Joins and aggregations only
need equal keys to be adjacent, in any order, so they use a hash as the leading key. The key itself is still
compared, so hash collisions do not affect correctness.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

Keys = str | Sequence[str]

KEY_HASH = "_key_hash"


def key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def with_key_hash(frame: DataFrame, keys: Keys) -> DataFrame:
    """Add the ``KEY_HASH`` column. Keys are cast to strings so that integers of different widths hash the same."""
    keys_sql = ", ".join(f"string(`{key}`)" for key in key_list(keys))
    return frame.selectExpr("*", f"hash({keys_sql}) AS {KEY_HASH}")


def aggregate_by(frame: DataFrame, keys: Keys, *aggregates: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` with a key hash, for sort-based aggregates: string min/max, sets and sketches."""
    return (
        with_key_hash(frame, keys)
        .groupBy(KEY_HASH, *key_list(keys))
        .agg(*aggregates)
        .drop(KEY_HASH)
    )
