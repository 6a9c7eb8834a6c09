import os

import pytest

from tests.naive_dumps import REJECTED, read_dumps
from tests.odd_tables import make_timestamp
from tests.support import (
    to_multiset,
    create_df,
    group_by_key,
    read_table_rows,
    write_tables,
)
from triplemill.analytics.release_history import ReleaseHistory, find_nonempty_releases
from triplemill.plans import store
from triplemill.sources.releases import Release
from triplemill.sources.tables import SCHEMAS

# Synthetic releases, oldest first, mapped to their triple objects. The last one is not listed as a directory.
RELEASES = {
    "/rdf/c/db/z": ['"stays"', '"returns"', '"A"@en', "_:blank"],
    "/rdf/c/db/a": ['"stays"', '"stays"', '"\\u0041"@EN', '"brief"'],
    "/rdf/c/db/b": ['"stays"', '"returns"', '"A"@en', "_:other"],
    "/rdf/c/single/v1": ['"only"'],
    "/rdf/c/broken/v1": ['"lost"'],
    "/rdf/c/broken/v2": ["corrupted"],
    "/rdf/c/db/unlisted": ['"never"'],
}
LINES = [
    (f"{path}/deep/{n}.nt", n, f"<a:s> <a:p> {o} .")
    for path, objects in RELEASES.items()
    for n, o in enumerate(objects)
]
ENTRIES = [
    (path, "unlisted" not in path, make_timestamp(min(n, 1)))
    for n, path in enumerate([*RELEASES, "/rdf/c/db/without-lines"])
]


@pytest.fixture(params=["example", "odd"])
def data_dir(request, small_data, tmp_path):
    if request.param == "example":
        return small_data
    return write_tables(tmp_path, ntriples_lines=LINES, store_entries=ENTRIES)


def read_ordered_releases(data_dir):
    """Map each database to its ``(release name, set of triples)`` pairs, oldest first."""
    mtimes = {
        path: mtime
        for path, is_dir, mtime in read_table_rows(data_dir, "store_entries")
        if is_dir
    }
    release_triples = {}
    for syntax, path, _, parsed in read_dumps(data_dir):
        folder = "/".join(path.split("/")[:5])
        if syntax == "ntriples" and folder in mtimes:
            ground_triples = (
                []
                if parsed == REJECTED
                else [t for t in parsed if not any(term.startswith("_:") for term in t)]
            )
            release_triples.setdefault(folder, set()).update(ground_triples)
    databases = group_by_key(
        (folder.rpartition("/")[0], (mtimes[folder], folder))
        for folder in release_triples
    )
    return {
        db: [(f.rpartition("/")[2], release_triples[f]) for _, f in sorted(releases)]
        for db, releases in databases.items()
    }


def expected_history(data_dir):
    rows = []
    for db, releases in read_ordered_releases(data_dir).items():
        for triple in set().union(*(triples for _, triples in releases)):
            names = [name for name, triples in releases if triple in triples]
            rows.append(
                (
                    db,
                    *triple,
                    names[0],
                    names[-1],
                    len(names),
                    triple in releases[-1][1],
                )
            )
    return to_multiset(rows)


def test_release_diff_compares_two_latest_releases(spark, data_dir):
    databases = read_ordered_releases(data_dir)
    release_pairs = [
        (db, *releases[-2], *releases[-1])
        for db, releases in databases.items()
        if releases[1:]
    ]
    assert to_multiset(store.release_diff(spark, data_dir)) == to_multiset(
        (db, *triple, "added" if triple in new else "removed", old_name, new_name)
        for db, old_name, old, new_name, new in release_pairs
        for triple in old ^ new
    )


def test_merge_release_history(spark, data_dir):
    assert to_multiset(
        store.merge_release_history(spark, data_dir)
    ) == expected_history(data_dir)


def test_merge_is_idempotent_and_recovers_from_incomplete_batch(spark, tmp_path):
    lines = create_df(spark, LINES, SCHEMAS["ntriples_lines"])
    releases = find_nonempty_releases(
        lines, create_df(spark, ENTRIES, SCHEMAS["store_entries"])
    )
    history = ReleaseHistory(spark, str(tmp_path / "history"))
    history.merge(lines, releases.where("release_name = 'a'"))
    before = to_multiset(history.read())

    history.merge(lines, releases)
    (tmp_path / "history/releases/batch=1/_SUCCESS").unlink()
    assert to_multiset(history.read()) == before
    for _ in range(2):
        history.merge(lines, releases)
    assert to_multiset(history.read()) == expected_history(
        write_tables(tmp_path, ntriples_lines=LINES, store_entries=ENTRIES)
    )


def test_finds_releases_on_filesystem(spark, tmp_path):
    (tmp_path / "chem/none").mkdir(parents=True)
    for name, mtime in {"v9": 1000, "v10": 2000, "V2": 2000}.items():
        release_dir = tmp_path / "chem/db" / name
        release_dir.mkdir(parents=True)
        for file_name in ("dump_1.ttl", "dump_1.ttl.md5"):
            (release_dir / file_name).touch()
        os.utime(release_dir, (mtime, mtime))
    (tmp_path / "chem/db/newer-file").touch()
    root = str(tmp_path)

    latest = Release.find(spark, root, "chem", "db")
    assert latest.path() == f"{root}/chem/db/v10"
    assert to_multiset(
        latest.entries(spark, r".*\.ttl").select("entry_path")
    ) == to_multiset([(latest.path("dump_1.ttl"),)])
    assert Release.find(spark, root, "chem", "db", "future").name == "future"
    with pytest.raises(FileNotFoundError, match="chem/none"):
        Release.find(spark, root, "chem", "none")
    overview = store.latest_release(spark, root)
    assert to_multiset(overview.select("release_name", "release_count")) == to_multiset(
        [("v10", 3), (None, 0)]
    )
