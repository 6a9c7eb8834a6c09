import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    collect_by_id,
    create_docs_df,
    create_docs_from_texts,
    generate_words,
    join_words,
)
from tests.support import to_multiset, read_table_rows
from triplemill.llm import queries
from triplemill.llm.quality import Threshold, evaluate_quality

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = [
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    ]
    return [*counts, len(words) < 20 or 100 * n_repeat_words > 30 * len(words)]


def assert_base_metrics(result_df, texts):
    actual = {
        doc_id: [row[name] for name in BASE_METRIC_COLUMNS]
        for doc_id, row in collect_by_id(result_df).items()
    }
    assert actual == {
        doc_id: reference_base_metrics(text) for doc_id, text in texts.items()
    }


def test_base_metrics_match_reference_on_repetitive_and_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n\n ",
        "a\n\na\na \na\r\n\n",
        "😀\u00a0é\x0bx#|",
        join_words(generate_words(0, 100_000) * 2),
        "a " * 8,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(80)))
        for _ in range(50)
    ]
    assert_base_metrics(
        evaluate_quality(create_docs_from_texts(spark, texts)), dict(enumerate(texts))
    )


def test_each_threshold_reports_its_failed_metric(spark):
    words = [word for stem in generate_words(0, 30) for word in ("the", stem + "ing")]
    lines = [join_words(words[i : i + 6]) for i in range(0, 60, 6)]
    cases = {
        None: join_words(words),
        "symbol_ratio": "# ".join(words),
        "stop_word_ratio": join_words(words[1::2]),
        "capitals_ratio": join_words(words).upper(),
        "mean_word_length": join_words(words, ["x" * 900]),
        "alphabetic_ratio": join_words(words, map(str, range(1000, 1040))),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
        "dup_line_ratio": "\nnext page\nback home\n".join(lines),
    }
    actual = collect_by_id(
        evaluate_quality(create_docs_from_texts(spark, cases.values()))
    )
    for doc_id, metric in enumerate(cases):
        assert (actual[doc_id]["failed_metrics"], actual[doc_id]["kept"]) == (
            [metric] if metric else [],
            not metric,
        )


def test_custom_thresholds_apply_alongside_base_rules(spark):
    docs = create_docs_df(
        spark,
        [
            (None, "# " * 5),
            (1, join_words(generate_words(0, 20))),
            (1, join_words(generate_words(0, 20))),
        ],
    )
    assert to_multiset(evaluate_quality(docs, []).select("doc_id", "kept")) == {
        (None, False): 1,
        (1, True): 2,
    }
    assert (
        evaluate_quality(docs, [Threshold("n_words", 20, 20)]).where("kept").count()
        == 2
    )
    assert evaluate_quality(docs, [Threshold("n_words", 21)]).where("kept").count() == 0
    assert evaluate_quality(create_docs_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="beauty"):
        evaluate_quality(docs, [Threshold("beauty", 1)])


def test_job_avoids_shuffle_and_agrees_with_labels(spark, medium_data):
    result_df = queries.quality_verdicts(spark, medium_data)
    assert not re.search(
        "Exchange|Python|Arrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert_base_metrics(
        result_df, dict(read_table_rows(medium_data, "documents", ["doc_id", "text"]))
    )
    predictions = collect_by_id(result_df.where("n_words >= 20"))
    labels = [
        row
        for row in read_table_rows(medium_data, "labels", ["doc_id", "quality"])
        if row[0] in predictions
    ]
    assert sum(
        predictions[doc_id]["kept"] == quality for doc_id, quality in labels
    ) >= 0.93 * len(labels)
