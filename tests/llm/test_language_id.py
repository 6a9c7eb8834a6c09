import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_by_id, create_docs_df, create_docs_from_texts
from tests.support import to_multiset, read_table_rows
from triplemill.llm import language_id, queries

ENGLISH_TEXT = "the weather there is rather better than the weather here"
GERMAN_TEXT = "das schöne wetter ist schon schöner als das wetter hier"
LABELLED_ROWS = [
    (1, ENGLISH_TEXT, "en"),
    (2, "the other", "en"),
    (3, GERMAN_TEXT, "de"),
    (4, "zzz", None),
    (5, None, "fr"),
]


def reference_code_length(training_texts, text, order):
    """Compute the code length of ``text`` in bits using byte-level PPM (escape method C) with exclusion."""
    context_counts = defaultdict(Counter)
    for data in (b"\n" * order + sample.encode() for sample in training_texts):
        for i in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[i - length : i]][data[i]] += 1
    bits, data = 0.0, b"\n" * order + text.encode()
    for i in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = {
                byte: n
                for byte, n in context_counts[data[i - length : i]].items()
                if byte not in excluded
            }
            if counts:
                bits += math.log2(
                    (sum(counts.values()) + len(counts))
                    / counts.get(data[i], len(counts))
                )
            if data[i] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return language_id.train(create_docs_df(spark, LABELLED_ROWS))


def test_code_lengths_match_reference(model):
    texts = ["the weather", "", "schöner als", "zzz 雨 t", "t"]
    expected = [
        [
            reference_code_length(samples, text, 3)
            for samples in ([GERMAN_TEXT], [ENGLISH_TEXT, "the other"])
        ]
        for text in texts
    ]
    assert list(model.trees) == ["de", "en"]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"the", b"xhe", b"xxe", b"xxx"])
def test_context_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-model.trees["en"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_long_text_is_scored_without_truncation(model):
    bits_once, bits_twice, bits_many = model.code_lengths(
        pa.array([ENGLISH_TEXT + "schön " * n for n in (1, 2, 700_001)])
    )
    assert bits_many == pytest.approx(
        bits_once + 700_000 * (bits_twice - bits_once), rel=1e-9
    )


def test_identify_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (None, "the weather", "de"),
        (4, "schöner"),
        (4, "schöner"),
    ]
    result_df = language_id.identify(create_docs_df(spark, rows), model).selectExpr(
        "doc_id", "lang_pred", "round(score)"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (None, "en", 1),
            (4, "de", 1),
            (4, "de", 1),
        ]
    )


def test_language_ties_are_broken_alphabetically(spark):
    tied_docs = create_docs_df(spark, [(1, ENGLISH_TEXT, "y"), (2, ENGLISH_TEXT, "x")])
    assert to_multiset(
        language_id.identify(tied_docs, language_id.train(tied_docs)).select(
            "lang_pred", "score"
        )
    ) == {("x", 0.5): 2}


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    docs = create_docs_from_texts(
        spark, [ENGLISH_TEXT, "今日は雨です", "1 2 3", None, GERMAN_TEXT]
    )
    filtered_df = language_id.filter_identified(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert set(collect_by_id(filtered_df)) == {0, 4}


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = language_id.train(create_docs_df(spark, []))
    docs = create_docs_from_texts(spark, [ENGLISH_TEXT, "1"])
    assert to_multiset(language_id.identify(docs, empty_model).select("lang_pred")) == {
        ("und",): 2
    }
    assert set(collect_by_id(language_id.filter_identified(docs, empty_model))) == {0}


def test_model_distinguishes_languages_with_small_max_grams(spark):
    bounded_model = language_id.train(
        create_docs_df(spark, LABELLED_ROWS), max_grams=30
    )
    assert bounded_model.code_lengths(pa.array([GERMAN_TEXT, ENGLISH_TEXT])).argmin(
        axis=1
    ).tolist() == [0, 1]


@pytest.mark.parametrize("order, max_grams", [(0, 1), (3, 30), (6, 60)])
def test_code_lengths_match_reference_when_max_grams_is_exceeded(
    spark, order, max_grams
):
    texts = [ENGLISH_TEXT, GERMAN_TEXT, "", "zzz 雨 t"]
    expected = [
        [
            reference_code_length(samples, text, order)
            for samples in ([GERMAN_TEXT], [ENGLISH_TEXT, "the other"])
        ]
        for text in texts
    ]
    partitioned_model = language_id.train(
        create_docs_df(spark, LABELLED_ROWS), order, max_grams
    )
    assert partitioned_model.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("max_grams", [30, 90])
def test_max_grams_does_not_affect_predictions_or_filtering(spread, max_grams):
    labelled_docs = create_docs_df(spread, [*LABELLED_ROWS, (6, GERMAN_TEXT, "twin")])
    docs = create_docs_df(
        spread,
        [
            *LABELLED_ROWS,
            (3, GERMAN_TEXT),
            (3, "is"),
            (None, "als hier"),
            (7, ""),
            (8, "1"),
            (9, "雨"),
        ],
    )
    default_model = language_id.train(labelled_docs)
    partitioned_model = language_id.train(labelled_docs, max_grams=max_grams)
    select_exprs = ["doc_id", "lang_pred", "round(score, 9)", "round(bits_per_byte, 9)"]
    expected, actual = (
        to_multiset(language_id.identify(docs, model).selectExpr(*select_exprs))
        for model in (default_model, partitioned_model)
    )
    assert actual == expected
    assert to_multiset(
        language_id.filter_identified(docs, partitioned_model)
    ) == to_multiset(language_id.filter_identified(docs, default_model))


def test_job_is_accurate_on_held_out_documents(spark, medium_data):
    predictions = collect_by_id(queries.predicted_languages(spark, medium_data))
    labels = dict(read_table_rows(medium_data, "documents", ["doc_id", "lang"]))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out_ids
    assert sum(
        predictions[doc_id]["lang_pred"] == labels[doc_id] for doc_id in held_out_ids
    ) >= 0.98 * len(held_out_ids)
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
