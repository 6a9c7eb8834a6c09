from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import create_isolated_session
from triplemill import folders
from triplemill.operators.staging import keeps_only_result, stage, union_staged
from triplemill.plans import classes
from triplemill.sources.manifest import load_sources


def test_stage_writes_to_checkpoint_dir_and_collects_metrics(spark):
    table = stage(
        spark.range(10).selectExpr("id", "repeat('é', int(id)) AS text"),
        "numbers",
        largest="max(id)",
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert table.paths[0].startswith(checkpoint_dir)
    assert (table.rows, table.measures) == (10, {"largest": 9})
    assert table.size > 90
    assert union_staged([table, stage(table.frame, "copy")]).frame.count() == 20


def test_scratch_scope_removes_only_its_own_folders(spark):
    outside = stage(spark.range(1), "outside")
    with folders.scratch_scope(spark):
        inside = stage(spark.range(1), "inside")
    assert folders.exists(spark, outside.paths[0])
    assert not folders.exists(spark, inside.paths[0])


def test_scratch_scope_preserves_folders_from_other_threads(spark):
    with folders.scratch_scope(spark), ThreadPoolExecutor(1) as pool:
        other_thread_table = pool.submit(stage, spark.range(1), "foreign").result()
    assert other_thread_table.frame.count() == 1


def test_session_checkpoint_dir_takes_precedence(spark, tmp_path):
    options = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    session = create_isolated_session(spark, options)
    assert stage(session.range(1), "one").paths[0].startswith(str(tmp_path))


def test_jobs_leave_session_config_unchanged(spark, odd_data):
    session = spark.newSession()
    original_conf = session.conf.getAll
    classes.class_publication_count(session, odd_data).collect()
    load_sources(session, odd_data)
    assert session.conf.getAll == original_conf


def test_keeps_only_result_moves_result_to_enclosing_scope_and_deletes_intermediates(
    spark,
):
    intermediates = []

    @keeps_only_result
    def step(df):
        intermediates.append(stage(df, "intermediate"))
        return stage(intermediates[0].frame, "result")

    with folders.scratch_scope(spark):
        result = step(spark.range(3))
        assert result.frame.count() == 3
        assert not folders.exists(spark, intermediates[0].paths[0])
    assert not folders.exists(spark, result.paths[0])


def test_refuses_to_remove_non_scratch_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="not a scratch folder"):
        folders.remove_scratch_folder(spark, str(tmp_path))
    assert tmp_path.exists()
