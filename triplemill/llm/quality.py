"""Evaluate text quality against thresholds on length and on symbol, stop-word and line ratios.

The thresholds compile to a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.llm.expressions import (
    WORD_PATTERN,
    expand_struct,
    index_range,
    evaluate_once,
    total,
    words,
)

# Base rules, applied regardless of the configured thresholds.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a and are as at be by for from have in is it not of on that the this to was with
    au avec dans de des du elle en est et il la le les par pas pour que qui sur un une
    auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las lo los no para por se su una y""".split()
)

# Maps each ratio to its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "alphabetic_ratio": ("n_alphabetic_words", "n_words"),
    "capitals_ratio": ("n_capital_runs", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


class Threshold(NamedTuple):
    """Inclusive bounds for a count or one of the ``RATIOS``."""

    metric: str
    low: float = float("-inf")
    high: float = float("inf")


THRESHOLDS = (
    Threshold("n_words", high=100_000),
    Threshold("mean_word_length", 3, 12),
    Threshold("symbol_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.03),
    Threshold("alphabetic_ratio", low=0.7),
    Threshold("capitals_ratio", high=0.3),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
    Threshold("words_per_line", low=2),
)


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text."""

    def ngram_at(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(all_words, start + 1, REPEAT_WINDOW))

    def repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(ngrams, i - 1).window) | (
                entry.window == F.get(ngrams, i + 1).window
            )

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered(offsets: Column) -> Column:
        return total(
            F.transform(
                offsets,
                lambda start, i: F.least(
                    start - F.get(offsets, i - 1), F.lit(REPEAT_WINDOW)
                ),
            )
        )

    starts = index_range(F.size(all_words) - REPEAT_WINDOW + 1)
    entries = F.transform(
        starts,
        lambda start: F.struct(ngram_at(start).alias("window"), start.alias("start")),
    )
    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    hashes = F.transform(starts, lambda start: F.xxhash64(ngram_at(start)))
    all_distinct = F.size(F.array_distinct(hashes)) == F.size(starts)
    return F.when(all_distinct, 0).otherwise(
        evaluate_once(
            evaluate_once(F.sort_array(entries), repeated_starts), count_covered
        )
    )


def _text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def count_matching(strings: Column, pattern: str) -> Column:
        return F.size(F.filter(strings, lambda s: s.rlike(pattern)))

    def compute_counts(parts: Column) -> Column:
        normalized_words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_lines": F.size(parts.lines),
            "n_stop_words": F.size(
                F.filter(normalized_words, lambda word: word.isin(sorted(stop_words)))
            ),
            "n_alphabetic_words": count_matching(parts.words, r"\p{L}"),
            "n_capital_runs": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")),
            "n_bullet_lines": count_matching(parts.lines, r"^\s*+[-*•·]"),
            "n_ellipsis_lines": count_matching(parts.lines, r"(?:\.\.\.|…)\s*+$"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        F.struct(words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def _metric(name: str) -> Column:
    return F.try_divide(*RATIOS[name]) if name in RATIOS else F.col(name)


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Compute quality metrics for each full text and check them against the base rules and the thresholds.

    Returns one row per input row, regardless of its id, with ``doc_id``, the counts, the ``RATIOS``, and

    - ``base_failed``: the text has fewer than 20 words, or over 30% of its words are in repeated 8-grams;
    - ``failed_metrics``: the metrics that are out of bounds, in the order of ``thresholds``;
    - ``kept``: the text passes the base rules and all thresholds.

    Words are split on ASCII whitespace, and lines without a word are ignored. A null text is treated as empty: its
    counts are 0 and it fails the base rules. A ratio with a zero denominator is null and violates no threshold.
    """
    counts = docs.select(
        "doc_id", expand_struct(_text_counts(F.coalesce("text", F.lit("")), stop_words))
    )
    if unknown := {rule.metric for rule in thresholds} - {*RATIOS, *counts.columns[1:]}:
        raise ValueError(f"unknown metrics: {', '.join(sorted(unknown))}")
    violations = (
        F.when(~_metric(metric).between(low, high), metric)
        for metric, low, high in thresholds
    )
    failed_metrics = F.array_compact(F.array(*violations).cast("array<string>"))
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return counts.select(
        "*",
        *(_metric(name).alias(name) for name in RATIOS),
        base_failed.alias("base_failed"),
        failed_metrics.alias("failed_metrics"),
        (~base_failed & (F.size(failed_metrics) == 0)).alias("kept"),
    )
