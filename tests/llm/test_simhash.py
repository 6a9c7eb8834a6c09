import random

import pytest
import xxhash

from tests.llm.corpus import (
    collect_by_id,
    create_docs_df,
    create_docs_from_texts,
    generate_words,
    join_words,
)
from tests.support import to_multiset
from triplemill.llm import queries, simhash
from triplemill.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(texts, max_distance):
    fingerprints, cluster_ids = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }, {}
    for root_id in sorted(fingerprints):
        frontier = (
            [root_id] if cluster_ids.setdefault(root_id, root_id) == root_id else []
        )
        for member_id in frontier:
            neighbors = [
                i
                for i in fingerprints
                if i not in cluster_ids
                and (fingerprints[i] ^ fingerprints[member_id]).bit_count()
                <= max_distance
            ]
            cluster_ids |= dict.fromkeys(neighbors, root_id)
            frontier += neighbors
    return {
        doc_id: (fingerprints[doc_id], cluster_ids[doc_id]) for doc_id in fingerprints
    }


@pytest.mark.parametrize(
    "max_distance, segments, tile_size", [(3, 2, 3), (5, 3, 512), (4, 2, 2)]
)
def test_clusters_of_incrementally_edited_texts_match_reference(
    spread, max_distance, segments, tile_size
):
    rng = random.Random(max_distance)
    texts = [
        None,
        "",
        "\n",
        "One",
        "one",
        "É b",
        "é b",
        join_words(generate_words(9, 70_000)),
    ]
    for seed in range(6):
        words = generate_words(seed, 50 + 40 * seed)
        for _ in range(40):
            words[rng.randrange(len(words))] = f"x{rng.random()}"
            texts.append(join_words(words))
    rng.shuffle(texts)
    actual = collect_by_id(
        near_duplicate_groups(
            create_docs_from_texts(spread, texts), 3, max_distance, segments, tile_size
        )
    )
    expected = reference_clusters(dict(enumerate(texts)), max_distance)
    assert {
        i: (row["fingerprint"] % 2**64, row["component_id"])
        for i, row in actual.items()
    } == expected
    assert all(
        row["is_first"] == (row["component_id"] == i) for i, row in actual.items()
    )


def test_dense_cluster_yields_far_fewer_edges_than_near_duplicate_pairs(spark):
    fingerprints_df = spark.range(4096).selectExpr("id AS fingerprint")
    assert (
        4095
        <= simhash._near_duplicate_edges(fingerprints_df, 3, 2, 512).count()
        < 4096 * 298 / 2 / 10
    )


def test_keeps_one_row_per_cluster_with_duplicates_ties_and_nulls(spark):
    rows = [
        (1, "a b"),
        (1, "a b", "en"),
        (None, "a b"),
        (2, "c d"),
        (2, "C D"),
        (4, None),
        (3, " "),
        (None, "e f"),
    ]
    docs = create_docs_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert to_multiset(deduped_df.selectExpr("doc_id", "lower(text)")) == to_multiset(
        [(1, "a b"), (2, "c d"), (3, " "), (None, "e f")]
    )


def test_drop_near_duplicates_does_not_shuffle_text(spark, capsys):
    deduped_df = drop_near_duplicates(
        create_docs_from_texts(spark, ["a b", "c d", "A B", None])
    )
    deduped_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert set(collect_by_id(deduped_df)) == {0, 1, 3}


def test_handles_empty_input(spark):
    assert near_duplicate_groups(create_docs_df(spark, [])).count() == 0


def test_job_matches_reference(spark, small_data, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, (fingerprint, cluster_id) in reference_clusters(texts, 3).items()
    ]
    assert to_multiset(queries.simhash_groups(spark, small_data)) == to_multiset(
        expected
    )
