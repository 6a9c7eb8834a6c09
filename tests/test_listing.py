import pytest

from tests.support import to_multiset
from triplemill import folders
from triplemill.sources import listing
from triplemill.sources.listing import list_folder


@pytest.fixture
def tree(tmp_path):
    root = tmp_path / "störe 100%"
    for name in ("a/db 1/v1/too-deep", "a/db 1/v[2]", "a/empty", "_b/é#?/.v1"):
        (root / name).mkdir(parents=True)
    for name in ("top.txt", "a/stray", "a/.stray.crc", "a/db 1/notes"):
        (root / name).touch()
    return root


def list_local_entries(root):
    paths = [
        path
        for pattern in ("*", "*/*", "*/*/*")
        for path in root.glob(pattern)
        if path.suffix != ".crc"
    ]
    return to_multiset(
        (str(path), path.is_dir(), path.stat().st_mtime_ns // 1_000_000)
        for path in paths
    )


def list_spark_entries(spark, root):
    return to_multiset(
        list_folder(spark, f"{root}/", depth=3).selectExpr(
            "entry_path", "is_dir", "unix_millis(modified_at)"
        )
    )


def test_subdirectories_are_listed_on_executors(spark, tree, monkeypatch):
    driver_listed_paths = []
    original_children = folders.children
    monkeypatch.setattr(
        folders,
        "children",
        lambda session, path: driver_listed_paths.append(path)
        or original_children(session, path),
    )
    assert list_spark_entries(spark, tree) == list_local_entries(tree)
    assert driver_listed_paths == [str(tree)]


def test_filesystem_unsupported_by_arrow_falls_back_to_paginated_listing(
    spark, tree, monkeypatch
):
    monkeypatch.setattr(folders, "uri_of", lambda *_: "viewfs://store/root")
    monkeypatch.setattr(listing, "_ENTRIES_AT_ONCE", 3)
    assert list_spark_entries(spark, tree) == list_local_entries(tree)


def test_missing_directory_has_no_entries(spark, tmp_path):
    assert not list_spark_entries(spark, tmp_path / "missing")
