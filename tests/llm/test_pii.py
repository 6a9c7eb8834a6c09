"""Tests for PII detection and redaction. All addresses, numbers and tokens are synthetic."""

import hashlib
import random
import re

from tests.llm.corpus import collect_by_id, create_docs_df, create_docs_from_texts
from tests.support import to_multiset
from triplemill.llm import queries
from triplemill.llm.pii import find_pii


def extract_digits(span):
    return [int(digit) for digit in re.findall("[0-9]", span)]


def is_card(span):
    luhn_checksum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(span)))
    )
    return 14 <= len(extract_digits(span)) <= 19 and luhn_checksum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 10 <= len(extract_digits(span)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_on_pii_dense_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "10.0.0",
        ".0255",
        ".256",
        "4111 1111 1111 1111",
        "555 0100",
        "😀é",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
    ] + ["1.2.3.99999999999999999999"]
    actual = collect_by_id(find_pii(create_docs_from_texts(spark, texts)))
    for doc_id, text in enumerate(texts):
        spans = [
            (span["kind"], span["start"], span["end"])
            for span in actual[doc_id]["spans"]
        ]
        assert [
            span for span in spans if span[0] in REFERENCE_DETECTORS
        ] == reference_spans(text)
        redacted_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        remaining_text = "".join(
            character
            for offset, character in enumerate(text)
            if offset not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z_]+]", "", actual[doc_id]["redacted"]) == remaining_text


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "à GB82 WEST 1234 5698 7654 32.": "à [IBAN].",
        "DE89370400440532013000, DE88370400440532013000": "[IBAN], DE88370400440532013000",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "part 123-45-6789": "part 123-45-6789",
        "SSN: 666-45-6789": "SSN: 666-45-6789",
        "(202) 555-0100 is my phone": "[LOCAL_PHONE] is my phone",
        "call +1 (202) 555-0100": "call [PHONE]",
        f'token = "{"a1" * 20}"': 'token = "[CREDENTIAL]"',
        f"commit {'a1' * 20}": f"commit {'a1' * 20}",
    }
    actual = collect_by_id(find_pii(create_docs_from_texts(spark, cases)))
    assert [actual[doc_id]["redacted"] for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_context_adjusts_score_without_dropping_base_spans(spark):
    texts = [
        "client 10.1.2.3",
        "10.1.2.3",
        "version 10.1.2.3",
        f"client {'é' * 60} 10.1.2.3",
    ]
    actual = collect_by_id(find_pii(create_docs_from_texts(spark, texts)))
    assert [
        span["score"] for doc_id in range(4) for span in actual[doc_id]["spans"]
    ] == [0.9, 0.6, 0.3, 0.6]


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(spark):
    runs = [
        "a" * 300_000,
        "7" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "12, " * 50_000,
    ]
    texts = [f"{run}\né x@y.z" for run in runs] + [
        "a@b" + ".c" * 100_000,
        " é a@b.c" * 20_000,
    ]
    actual = collect_by_id(
        find_pii(create_docs_from_texts(spark, texts)).selectExpr(
            "doc_id", "size(spans) n", "element_at(spans.end, -1) e"
        )
    )
    assert [(actual[i]["n"], actual[i]["e"]) for i in range(7)] == list(
        zip([1] * 6 + [20_000], map(len, texts))
    )


def test_find_pii_handles_edge_case_rows(spark):
    result_df = find_pii(
        create_docs_df(spark, [(1, None), (2, ""), (None, "a@b.c"), (None, "a@b.c")])
    )
    expected = {(1, 0, None): 1, (2, 0, ""): 1, (None, 1, "[EMAIL]"): 2}
    assert (
        to_multiset(result_df.selectExpr("doc_id", "size(spans)", "redacted"))
        == expected
    )
    assert find_pii(create_docs_df(spark, [])).count() == 0


def test_job_matches_reference(spark, small_data, texts):
    result_df = queries.personal_data(spark, small_data)
    assert not re.search(
        "Exchange|Python|Arrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    actual = collect_by_id(result_df)
    for doc_id, text in texts.items():
        expected_spans, row = [
            ":".join(map(str, span)) for span in reference_spans(text)
        ], actual[doc_id]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_DETECTORS
        ]
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("credential")
        ] == expected_spans
