import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_by_id,
    create_docs_df,
    create_docs_from_texts,
    generate_words,
    join_words,
)
from tests.support import to_multiset, create_isolated_session
from triplemill.llm import line_dedup, queries
from triplemill.llm.line_dedup import (
    SimilarityConfig,
    dedup_lines,
    drop_duplicate_lines,
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_removed_lines(texts, config):
    """Return each text's removed lines as ``(line_no, source_id, source_line_no, distance)``, using brute force."""
    first_seen, removed = {}, [[] for _ in texts]
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate((text or "").split("\n")):
            units = tuple(line.split() if config.unit == "word" else line.strip())
            near_matches = (
                (*location, distance)
                for candidate, location in first_seen.items()
                if min(len(units), len(candidate)) >= config.min_units
                and abs(len(units) - len(candidate)) <= config.max_edits
                and len(set(units) - set(candidate)) <= config.max_edits
                and (distance := edit_distance(units, candidate)) <= config.max_edits
            )
            if units and (
                match := (
                    (*first_seen[units], 0)
                    if units in first_seen
                    else next(near_matches, None)
                )
            ):
                removed[doc_id].append((line_no, *match))
            first_seen.setdefault(units, (doc_id, line_no))
    return removed


def assert_matches_reference(result_df, texts, config):
    actual = collect_by_id(result_df)
    for doc_id, (text, removed) in enumerate(
        zip(texts, reference_removed_lines(texts, config))
    ):
        assert [tuple(line.values()) for line in actual[doc_id]["removed"]] == removed
        removed_line_nos = {line[0] for line in removed}
        expected_text = text and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in removed_line_nos
        )
        assert actual[doc_id]["text"] == expected_text


@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityConfig(1, "word", 5),
        SimilarityConfig(2, "character", 6),
        SimilarityConfig(0),
    ],
    ids=str,
)
def test_dedup_of_many_similar_lines_matches_reference(spread, likeness):
    rng = random.Random(1)
    separator = " " if likeness.unit == "word" else ""
    length_limit = 7 + 3 * likeness.max_edits
    lines = [
        separator.join(rng.choices("aéb", k=rng.randrange(length_limit)))
        for _ in range(400)
    ]
    texts = ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]
    assert_matches_reference(
        dedup_lines(create_docs_from_texts(spread, texts), likeness), texts, likeness
    )


def test_handles_edits_at_every_position_and_edge_case_texts(spark):
    line = generate_words(0, 11)
    edited_lines = [
        join_words(line[:i], inserted, line[i + n_deleted :])
        for i in range(12)
        for inserted, n_deleted in (([], 1), ("x", 1), ("y", 0))
    ]
    texts = [
        join_words(line),
        *edited_lines,
        join_words("p", line, "q"),
        f"\n \n\t{'  '.join(line)}\r\n\nend",
        None,
        "",
        "end",
    ]
    assert_matches_reference(
        dedup_lines(create_docs_from_texts(spark, texts)), texts, SimilarityConfig()
    )


def test_handles_long_lines_duplicate_rows_and_duplicate_or_null_ids(spark):
    long_line = generate_words(0, 50_000)
    rows = [
        (None, "a\nb"),
        (1, "a"),
        (1, "a"),
        (2, "c\n"),
        (2, "c"),
        (3, None),
        (4, " "),
        (5, "a\n\na"),
    ]
    docs = create_docs_df(
        spark,
        [
            *rows,
            (6, join_words(long_line)),
            (7, join_words(long_line[:-9], long_line[-8:])),
        ],
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (None, "b"),
        (1, "a"),
        (1, "a"),
        (2, "c"),
        (3, None),
        (4, " "),
        (6, "w"),
    ]
    assert to_multiset(deduped_df.selectExpr("doc_id", "left(text, 1)")) == to_multiset(
        expected
    )


def test_frequent_template_yields_one_candidate_pair_per_line(spark):
    text_expr = "binary(concat('seen ', id, ' times in a b c d e')) AS text"
    lines_df = spark.range(3000).selectExpr(
        "id AS doc_order", "0 AS text_hash", "0 AS line_no", text_expr
    )
    assert line_dedup._find_candidate_pairs(lines_df, SimilarityConfig()).rows == 2999


def test_handles_long_repeated_word_lines_with_identical_variants(spark):
    result_df = dedup_lines(
        create_docs_from_texts(
            spark,
            ["la " * 100_001, "la " * 100_000, "la " * 50_000 + "di " + "la " * 50_000],
        )
    )
    assert to_multiset(result_df.select("doc_id", F.inline("removed"))) == to_multiset(
        [(1, 0, 0, 0, 1), (2, 0, 0, 0, 1)]
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"}],
)
def test_preserves_session_config(spark, options):
    session = create_isolated_session(spark, options)
    docs = create_docs_from_texts(session, ["a", "a"])
    original_conf = session.conf.getAll
    assert drop_duplicate_lines(docs, SimilarityConfig(max_edits=0)).count() == 1
    assert session.conf.getAll == original_conf


def test_handles_empty_input(spark):
    assert dedup_lines(create_docs_df(spark, [])).count() == 0


def test_job_matches_reference(spark, small_data, texts):
    assert_matches_reference(
        queries.deduplicated_lines(spark, small_data),
        [texts[i] for i in range(len(texts))],
        SimilarityConfig(),
    )
