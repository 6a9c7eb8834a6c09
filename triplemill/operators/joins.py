"""Skew-safe joins for data where a single key, such as a frequently cited compound, has a large share of the rows.

There are two kinds of hot key. A key with many rows on one side produces an oversized shuffle partition, which
adaptive query execution (AQE) splits (:func:`skew_join`). With many rows on both sides, the input can look small
while the output is their Cartesian product, so the key is salted into tiles before the join (:func:`tiled_join`).
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill import settings
from triplemill.operators.keys import KEY_HASH, Keys, key_list, with_key_hash
from triplemill.operators.staging import Staged, stage

# Size in bytes of one 64-bit Bloom filter word when stored as a row of a broadcast table.
_WORD_BYTES = 32
# With three bits per key, these load factors give false positive rates of about 1% and 50%.
_LEAST_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 32


def skew_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that sorting is cheap and AQE can split skewed partitions.

    Both come from adding a hash to the join key (:mod:`triplemill.operators.keys`). Spark only splits a join whose
    sides come directly from a shuffle; with the added key, the join never shares its partitioning with an upstream
    or downstream aggregation. Outer, semi and anti joins are split on the left side, so put hot keys there.
    """
    return (
        with_key_hash(left, on)
        .join(with_key_hash(right, on), [KEY_HASH, *key_list(on)], how)
        .drop(KEY_HASH)
    )


def semi_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key occurs in ``other``. Either side may be skewed."""
    return skew_join(
        rows, other.select(key_list(on)).distinct(), on, "left_semi"
    ).select(rows.columns)


def anti_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose join key does not occur in ``other``. Either side may be skewed."""
    return skew_join(
        rows, other.select(key_list(on)).distinct(), on, "left_anti"
    ).select(rows.columns)


def staged_join(
    rows: DataFrame, table: Staged, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join to a staged table, broadcasting it if it is small enough and using :func:`skew_join` otherwise."""
    return (
        rows.join(table.side(), key_list(on), how)
        if table.is_small
        else skew_join(rows, table.frame, on, how)
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table that is usually small, such as axioms or a resolved thesaurus.

    The planner cannot tell that a filtered subset of a huge triple table is small, and AQE only finds out after
    shuffling ``rows``. The lookup table is therefore materialized and measured first: if it is small it is
    broadcast and ``rows`` is not shuffled, otherwise this falls back to :func:`skew_join`.
    """
    return staged_join(rows, stage(lookup, "lookup"), on, how)


def _with_bloom_bits(frame: DataFrame, on: Keys, num_words: int) -> DataFrame:
    """Add each key's Bloom filter word index (``_word``) and the mask of its three bits in that word (``_mask``)."""
    hash_sql = f"xxhash64({', '.join(f'string(`{key}`)' for key in key_list(on))})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return frame.selectExpr(
        "*",
        f"pmod(shiftright({hash_sql}, 18), {num_words}) AS _word",
        f"{mask_sql} AS _mask",
    )


class Screen(NamedTuple):
    """A Bloom filter for a key set too large to broadcast. It has no false negatives and few false positives."""

    bloom: Staged
    words: int

    @classmethod
    def of(cls, keys: DataFrame, on: Keys, count: int) -> "Screen | None":
        """Build a filter for about ``count`` keys, or return None if they would saturate any broadcastable one."""
        num_words = min(
            count // _LEAST_KEYS_PER_WORD + 1,
            settings.broadcast_bytes(keys.sparkSession) // _WORD_BYTES,
        )
        if num_words < 1 or count > _MOST_KEYS_PER_WORD * num_words:
            return None
        bits = (
            _with_bloom_bits(keys, on, num_words)
            .groupBy("_word")
            .agg(F.bit_or("_mask").alias("_bits"))
        )
        return cls(stage(bits, "bloom-filter"), num_words)

    def split(self, rows: DataFrame, *keys: Keys) -> tuple[DataFrame, DataFrame]:
        """Split rows into those where any given key passes the filter and the rest. Each is a shuffle-free scan."""
        flagged = rows.withColumn("_passes", F.lit(False))
        for on in keys:
            flagged = _with_bloom_bits(flagged, on, self.words).join(
                self.bloom.side(), "_word", "left"
            )
            flagged = flagged.withColumn(
                "_passes", F.expr("_passes OR (coalesce(_bits, 0L) & _mask) = _mask")
            )
            flagged = flagged.drop("_word", "_mask", "_bits")
        return flagged.where("_passes").drop("_passes"), flagged.where(
            "NOT _passes"
        ).drop("_passes")


def screened(
    rows: DataFrame, table: Staged, on: Keys, keys: DataFrame | None = None
) -> DataFrame:
    """Prefilter rows with a Bloom filter of the keys in ``table``, or in ``keys`` derived from it.

    The result may contain false positives. ``rows`` is not shuffled.
    """
    bloom_filter = Screen.of(table.frame if keys is None else keys, on, table.rows)
    return bloom_filter.split(rows, on)[0] if bloom_filter else rows


def bloom_filter_join(
    rows: DataFrame,
    table: Staged,
    on: Keys,
    how: str = "inner",
    derived: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`staged_join`, optimized for wide rows, such as full texts, of which many have no match.

    A table that is too large to broadcast is summarized in a broadcastable Bloom filter. Only rows that pass the
    filter are shuffled; ``left`` and ``left_anti`` joins read the rest in a second scan. If the table would saturate
    the largest filter, all rows are shuffled. Every strategy gives the same result. ``derived`` replaces the table
    as in :meth:`Staged.side`, and its keys must be a subset of the table's.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be screened")
    right = table.side(derived)
    if table.is_small:
        return rows.join(right, key_list(on), how)
    bloom_filter = Screen.of(table.frame, on, table.rows)
    if not bloom_filter:
        return skew_join(rows, right, on, how)
    candidates, unmatched = bloom_filter.split(rows, on)
    joined = skew_join(candidates, right, on, how)
    return union_all(joined, unmatched) if how in ("left", "left_anti") else joined


def semi_join_changes(
    table: DataFrame, changes: Staged, on: Keys, keys: DataFrame | None = None
) -> DataFrame:
    """Return the rows of a large table whose join key occurs in ``changes``, or in ``keys`` derived from them.

    For a small change set, the large table is scanned but never shuffled. For a large one, a Bloom filter
    (:class:`Screen`) drops most unmatched rows before the shuffle.
    """
    changed_keys = (changes.frame if keys is None else keys).select(key_list(on))
    if changes.is_small:
        return table.join(changes.side(changed_keys), on, "left_semi").select(
            table.columns
        )
    return semi_join(screened(table, changes, on, changed_keys), changed_keys, on)


def anti_join_changes(changes: Staged, table: DataFrame, on: Keys) -> DataFrame:
    """Return the changes whose join key is not in a large table, without shuffling it for a small change set."""
    if not changes.is_small:
        return anti_join(
            changes.frame, screened(table.select(key_list(on)), changes, on), on
        )
    existing_keys = semi_join_changes(
        table.select(key_list(on)), changes, on
    ).distinct()
    return changes.frame.join(changes.side(existing_keys), on, "left_anti").select(
        changes.frame.columns
    )


def union_all(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null (unbound)."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def _salt_and_replicate(
    frame: DataFrame, columns: list[str], salt_col: str, replica_col: str
) -> DataFrame:
    """Hash each row to one tile index in ``salt_col`` and replicate it for every tile index in ``replica_col``."""
    columns_sql = ", ".join(f"`{column}`" for column in columns)
    return frame.selectExpr(
        *(f"`{column}`" for column in columns),
        f"pmod(xxhash64({columns_sql}), coalesce({salt_col}s, 1L)) AS {salt_col}",
        f"explode(sequence(0L, coalesce({replica_col}s, 1L) - 1)) AS {replica_col}",
    )


def _join_tiles(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    salted_keys = [*keys, "_left_tile", "_right_tile"]
    # An explicit partition count stops AQE from coalescing partitions that are small only before the join.
    repartitioned = left.repartition(
        settings.shuffle_partitions(left.sparkSession), *salted_keys
    )
    return repartitioned.join(right.hint("shuffle_hash"), salted_keys).drop(
        "_left_tile", "_right_tile"
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Run a salted many-to-many inner join, limiting each task to about one tile of rows per side and key."""
    keys = key_list(on)
    tile_rows = settings.tile_rows(left.sparkSession)
    sides = union_all(
        left.selectExpr(*keys, "true AS _is_left"),
        right.selectExpr(*keys, "false AS _is_left"),
    )
    counts = sides.groupBy(keys).agg(
        F.expr("count_if(_is_left) AS _left"),
        F.expr("count_if(NOT _is_left) AS _right"),
    )
    tile_counts = (
        f"ceil({side} / {tile_rows}) AS {side}_tiles" for side in ("_left", "_right")
    )
    hot_keys = stage(
        counts.where(f"double(_left) * _right > {tile_rows}").selectExpr(
            *keys, *tile_counts
        ),
        "hot-keys",
    )
    if not hot_keys.rows:
        return skew_join(left, right, keys)
    return _join_tiles(
        _salt_and_replicate(
            skew_join(left, hot_keys.side(), keys, "left"),
            left.columns,
            "_left_tile",
            "_right_tile",
        ),
        _salt_and_replicate(
            skew_join(right, hot_keys.side(), keys, "left"),
            right.columns,
            "_right_tile",
            "_left_tile",
        ),
        keys,
    )


def tiled_cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the Cartesian product of two DataFrames, for reports that need every combination.

    Both sides are counted, salted into tiles and equi-joined on the tile, so neither has to fit in one task.
    """
    tile_rows = settings.tile_rows(left.sparkSession)
    lhs = stage(left, "grid-rows")
    rhs = stage(right, "grid-columns")
    tile_counts = (
        f"{lhs.rows // tile_rows + 1}L AS _left_tiles",
        f"{rhs.rows // tile_rows + 1}L AS _right_tiles",
    )
    return _join_tiles(
        _salt_and_replicate(
            lhs.frame.selectExpr("*", *tile_counts),
            left.columns,
            "_left_tile",
            "_right_tile",
        ),
        _salt_and_replicate(
            rhs.frame.selectExpr("*", *tile_counts),
            right.columns,
            "_right_tile",
            "_left_tile",
        ),
        [],
    )
