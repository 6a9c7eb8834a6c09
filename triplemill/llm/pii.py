"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise or lower
their score. Patterns run in linear time and constant stack space, even on long runs of letters or digits.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.llm.expressions import (
    expand_struct,
    index_range,
    evaluate_once,
    prefix_scan,
    total,
)

MIN_SCORE = 0.5
CONTEXT_BYTES = 48
CONTEXT_WEIGHT = 0.3

# Context words suggesting that a nearby number is a false positive.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "version",
)


def _extract_alphanumerics(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("[0-9A-Z]"), 0)


def _has_digit_count(span: Column, min_digits: int, max_digits: int) -> Column:
    return F.regexp_count(span, F.lit("[0-9]")).between(min_digits, max_digits)


def passes_luhn(span: Column) -> Column:
    """Validate the Luhn checksum: with every second digit from the right doubled, the digit sum must be 0 modulo 10."""

    def luhn_value(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        total(
            F.transform(
                F.reverse(F.regexp_extract_all(span, F.lit("[0-9]"), 0)), luhn_value
            )
        )
        % 10
        == 0
    )


def passes_mod_97(span: Column) -> Column:
    """Check that an IBAN, with its first four characters moved to the end and letters as 10 to 35, is 1 modulo 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(span, F.lit(5)), F.left(span, F.lit(4)))
    return F.aggregate(_extract_alphanumerics(rotated), F.lit(0), update_remainder) == 1


def _is_card(span: Column) -> Column:
    return _has_digit_count(span, 14, 19) & passes_luhn(span)


def _is_ip(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


class Detector(NamedTuple):
    """Detection rule for one kind of PII.

    A match of ``pattern`` (Java syntax, must not match the empty string) that passes ``confirm`` gets the base
    ``score``. A nearby ``context`` word raises the score and a nearby negative context word lowers it. If ``always``
    is set, the match is reported regardless of its score.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = F.isnotnull
    always: bool = False


DETECTORS = (
    Detector(
        "email",
        # A match can only start at the beginning of a run of local-part characters or at the end of the previous match.
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        ("contact", "email", "mail", "mailto"),
        always=True,
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        ("address", "client", "host", "ip"),
        _is_ip,
        True,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        ("card", "credit", "debit", "mastercard", "visa"),
        _is_card,
        True,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        ("call", "fax", "mobile", "phone", "tel"),
        lambda span: _has_digit_count(span, 10, 15),
        always=True,
    ),
    Detector(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)(?!\w)",
        0.8,
        ("account", "bank", "iban"),
        passes_mod_97,
    ),
    Detector(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        ("social security", "ssn", "taxpayer"),
        lambda span: ~span.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    Detector(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9)] .)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])",
        0.3,
        ("call", "fax", "mobile", "phone", "tel"),
    ),
    Detector(
        "credential",
        r"(?<![\w-])[\w-]{32,}+",
        0.3,
        ("bearer", "key", "password", "secret", "token"),
        lambda span: span.rlike("[0-9]") & span.rlike("[A-Za-z]"),
    ),
)

_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string, score: double, first_byte: int, end_byte: int>>"


def _byte_substring(data: Column, first_byte: Column, end_byte: Column) -> Column:
    """Extract a substring by byte offsets. Character offsets would force Spark to scan from the start of the text."""
    return F.substring(data, first_byte + 1, end_byte - first_byte).cast("string")


def _context_score(
    detector: Detector, data: Column, first_byte: Column, end_byte: Column
) -> Column:
    def has_keyword(context: Column, keywords: Sequence[str]) -> Column:
        return context.rlike(
            rf"(?i)(?<!\p{{L}})(?:{'|'.join(keywords) or '(?!)'})(?!\p{{L}})"
        ).cast("int")

    def adjust_score(context: Column) -> Column:
        evidence = has_keyword(context, detector.context) - has_keyword(
            context, NEGATIVE_CONTEXT_WORDS
        )
        return F.round(
            F.greatest(
                F.lit(0.0),
                F.least(F.lit(1.0), detector.score + CONTEXT_WEIGHT * evidence),
            ),
            2,
        )

    before = _byte_substring(
        data, F.greatest(first_byte - CONTEXT_BYTES, F.lit(0)), first_byte
    )
    return evaluate_once(
        F.concat_ws(
            " ", before, _byte_substring(data, end_byte, end_byte + CONTEXT_BYTES)
        ),
        adjust_score,
    )


def _detect_spans(
    text: Column, data: Column, detector: Detector, rank: int, min_score: float
) -> Column:
    """Find one detector's spans. Spark does not expose match offsets, so they are summed from match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        def end_offsets(gaps: Column, length_fn: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(
                    matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
                ),
                lambda a, b: a + b,
            )

        def char_and_byte_ends(gaps: Column) -> Column:
            return F.struct(
                end_offsets(gaps, F.length).alias("characters"),
                end_offsets(gaps, F.octet_length).alias("bytes"),
            )

        def build_spans(ends: Column) -> Column:
            def build_span(i: Column) -> Column:
                first_byte = ends.bytes[i] - F.octet_length(matches[i])
                score = _context_score(detector, data, first_byte, ends.bytes[i])
                sort_key = (
                    ends.characters[i] - F.length(matches[i]),
                    F.lit(rank),
                    ends.characters[i],
                )
                return F.struct(
                    *sort_key, F.lit(detector.kind), score, first_byte, ends.bytes[i]
                )

            return F.transform(
                F.filter(
                    index_range(F.size(matches)), lambda i: detector.confirm(matches[i])
                ),
                build_span,
            )

        spans = evaluate_once(
            evaluate_once(F.split(text, detector.pattern), char_and_byte_ends),
            build_spans,
        )
        return F.when(
            F.exists(matches, lambda match: detector.confirm(match)), spans
        ).cast(_SPANS_TYPE)

    detected = F.coalesce(
        evaluate_once(
            F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate_matches
        ),
        F.array(),
    )
    return (
        detected
        if detector.always
        else F.filter(detected, lambda span: span.score >= min_score)
    )


def _redact(data: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and take the kind of the first."""

    def replace_spans(max_ends: Column) -> Column:
        def redact_span(span: Column, i: Column) -> Column:
            prefix = _byte_substring(data, max_ends[i], span.first_byte)
            return F.when(
                span.first_byte >= max_ends[i],
                F.concat(prefix, F.lit("["), F.upper(span.kind), F.lit("]")),
            )

        return F.concat_ws(
            "",
            F.transform(spans, redact_span),
            _byte_substring(data, F.element_at(max_ends, -1), F.length(data)),
        )

    return evaluate_once(
        prefix_scan(F.array_prepend(spans.end_byte, 0), lambda a, b: F.greatest(a, b)),
        replace_spans,
    )


def find_pii(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Detect PII in each full text, returning ``(doc_id, spans, redacted)`` per input row regardless of its id.

    ``spans`` holds ``(kind, start, end, score)`` sorted by start, then by detector order. Offsets are zero-based,
    end-exclusive and measured in code points. Matches of one kind are leftmost and non-overlapping, and a match that
    fails validation is not retried at a shorter length; different kinds may overlap. A null text has no spans and
    stays null.
    """

    def detect_and_redact(data: Column) -> Column:
        def build_result(spans: Column) -> Column:
            fields = ("kind", "start", "end", "score")
            output_spans = F.transform(
                spans,
                lambda span: F.struct(*(span[name].alias(name) for name in fields)),
            )
            redacted = F.when(F.size(spans) > 0, _redact(data, spans)).otherwise(text)
            return F.struct(output_spans.alias("spans"), redacted.alias("redacted"))

        detected = (
            _detect_spans(text, data, detector, rank, min_score)
            for rank, detector in enumerate(detectors)
        )
        return evaluate_once(
            F.sort_array(F.concat(F.array().cast(_SPANS_TYPE), *detected)), build_result
        )

    text = F.col("text")
    return docs.select(
        "doc_id", expand_struct(evaluate_once(text.cast("binary"), detect_and_redact))
    )
