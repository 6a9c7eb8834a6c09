import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_large_input_session,
    to_multiset,
    create_isolated_session,
)
from triplemill import settings
from triplemill.operators import ranking
from triplemill.operators.joins import (
    tiled_cross_join,
    lookup_join,
    bloom_filter_join,
    skew_join,
    tiled_join,
    anti_join_changes,
)
from triplemill.operators.keys import KEY_HASH, aggregate_by, with_key_hash
from triplemill.operators.staging import stage


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("Initial Plan")[0]


def create_skewed_df(spark, num_rows, value_col):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", f"id AS {value_col}"
    )


def test_skew_join_splits_hot_key_despite_aggregations_on_join_key(spark, capsys):
    session = create_isolated_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        },
    )
    skewed_df = create_skewed_df(session, 60_000, "value")
    counts_df = create_skewed_df(session, 900, "other").groupBy("key").count()
    baseline_df, skew_join_df = (
        joined_df.groupBy("key").sum()
        for joined_df in (
            skewed_df.join(counts_df, "key"),
            skew_join(skewed_df, counts_df, "key"),
        )
    )
    assert "skew=true" not in get_executed_plan(baseline_df, capsys)
    assert "skew=true" in get_executed_plan(skew_join_df, capsys)
    assert to_multiset(skew_join_df) == to_multiset(baseline_df)


def test_key_hashing_handles_collisions_and_mixed_integer_widths(spark):
    keys_df = spark.range(300_000).selectExpr("concat('key', id) AS key")
    assert with_key_hash(keys_df, "key").select(KEY_HASH).distinct().count() < 300_000
    assert (
        skew_join(keys_df, keys_df, "key").count()
        == aggregate_by(keys_df, "key", F.count("*")).count()
        == 300_000
    )
    assert (
        skew_join(spark.range(5), spark.range(5).selectExpr("int(id)"), "id").count()
        == 5
    )


def test_tiled_join_spreads_two_sided_skew_across_partitions(spark):
    session = create_isolated_session(spark, {settings.TILE_ROWS: "20"})
    left_df = create_skewed_df(session, 600, "a")
    right_df = create_skewed_df(session, 450, "b")
    joined_df = tiled_join(left_df, right_df, "key")
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    rows_per_partition = to_multiset(joined_df.select(F.spark_partition_id()))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


def test_tiled_cross_join_runs_as_equi_join(spark, capsys):
    session = create_isolated_session(spark, {settings.TILE_ROWS: "10"})
    joined_df = tiled_cross_join(
        session.range(35).toDF("a"), session.range(21).toDF("b")
    )
    assert to_multiset(joined_df) == to_multiset(
        (a, b) for a in range(35) for b in range(21)
    )
    assert "ShuffledHashJoin" in get_executed_plan(joined_df, capsys)


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100000", True), ("100", False)])
def test_broadcasts_only_tables_below_size_threshold(
    spark, capsys, limit, is_broadcast
):
    session = create_isolated_session(
        spark,
        {settings.BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
    joined_df = lookup_join(session.range(1000), session.range(50), "id")
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df, capsys)) == is_broadcast
    assert joined_df.count() == 50
    assert to_multiset(
        anti_join_changes(
            stage(session.range(998, 1002), "changes"), session.range(1000), "id"
        )
    ) == to_multiset([(1000,), (1001,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit", ["100000", "4000", "100"], ids=["broadcast", "screened", "shuffled"]
)
def test_bloom_filter_join_matches_standard_join(spark, limit, how):
    session = create_isolated_session(spark, {settings.BROADCAST_BYTES: limit})
    left_df = session.range(3000, numPartitions=2).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS own"
    )
    right_df = session.range(400, numPartitions=2).selectExpr(
        "int(nullif(id div 2 * 9, 9)) AS key", "id AS other"
    )
    joined_df = bloom_filter_join(left_df, stage(right_df, "others"), "key", how)
    expected_df = left_df.join(right_df, "key", how)
    assert joined_df.dtypes == expected_df.dtypes
    assert to_multiset(joined_df) == to_multiset(expected_df)


def test_bloom_filter_drops_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    session = create_isolated_session(spark, {settings.BROADCAST_BYTES: "10000"})
    monkeypatch.setattr(
        "triplemill.operators.joins.skew_join", lambda filtered_df, *_: filtered_df
    )
    assert (
        1000
        <= bloom_filter_join(
            session.range(50_000), stage(session.range(1000), "few"), "id"
        ).count()
        < 2000
    )


def test_row_number_and_running_min_span_partitions(spark):
    rows = [(i % 2, i * 37 % 101, i) for i in range(101)]
    df = create_large_input_session(spark).createDataFrame(
        rows, "side long, position long, value long"
    )
    expected_ranks = [
        (*row, sum(other[0] == row[0] and other[1] >= row[1] for other in rows))
        for row in rows
    ]
    expected_minima = [
        (side, position, min(v for _, p, v in rows if p >= position))
        for side, position, _ in rows
    ]
    assert to_multiset(
        ranking.with_row_number(df, [F.desc("position")], ["side"])
    ) == to_multiset(expected_ranks)
    assert to_multiset(
        ranking.running_min(df, "value", [F.desc("position")])
    ) == to_multiset(expected_minima)


def test_top_per_group_applies_limit_before_shuffle(spark, capsys):
    plan = get_executed_plan(
        ranking.top_per_group(
            create_skewed_df(spark, 100, "value"), "key", ["value"], 3
        ),
        capsys,
    )
    assert "3, Partial" in plan
