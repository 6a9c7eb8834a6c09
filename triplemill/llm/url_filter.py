"""Allow or block URLs: by explicit rules where one fits, and otherwise by boosted trees on how the URL is spelled.

Features, training and scoring use built-in functions only.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.llm import boosting
from triplemill.llm.expressions import (
    ascii_lower,
    expand_struct,
    index_range,
    evaluate_once,
)
from triplemill.operators.joins import skew_join, union_all
from triplemill.operators.staging import Staged, stage

SAMPLE_PER_CLASS = 20_000

# Words in host names that mark gambling, adult content, drug sales, advertising and spam.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "malware",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)

# How many labelled URLs a suffix needs before its own rate counts as much as the overall rate.
_SMOOTHING = 20
_SUFFIXES = ("top_level", "domain", "extension")
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A verdict on the paths that start with ``path``, on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z lower-cased; empty if there is none."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits, from the runs of their sorted sequence."""

    def of_sorted(ordered: Column) -> Column:
        def of_runs(lasts: Column) -> Column:
            runs = F.transform(
                lasts, lambda last, i: last - F.coalesce(F.get(lasts, i - 1), F.lit(-1))
            )
            return F.aggregate(
                runs,
                F.lit(0.0),
                lambda bits, run: bits + run / size * F.log2(size / run),
            )

        size = F.size(ordered)
        return evaluate_once(
            F.filter(
                index_range(size),
                lambda i: ~ordered[i].eqNullSafe(F.get(ordered, i + 1)),
            ),
            of_runs,
        )

    return evaluate_once(F.sort_array(F.split(text, "")), of_sorted)


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe the spelling of a URL; all 0 for a null or empty one."""

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    url = F.coalesce(url, F.lit(""))
    return {
        "length": F.length(url),
        "host_length": F.length(extract_host(url)),
        "host_depth": count(extract_host(url), "[^.]+"),
        "host_hyphens": count(extract_host(url), "-"),
        "path_depth": count(extract_path(url), "[^/]+"),
        "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": count(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "[^&]+"),
    }


def _suffixes(url: Column) -> list[Column]:
    """The last label of the host, its last two labels, and the file extension of the path."""
    host = extract_host(url)
    extension = ascii_lower(
        F.regexp_extract(extract_path(url), r"\.([0-9A-Za-z]++)\z", 1)
    )
    return [
        F.substring_index(host, ".", -1),
        F.substring_index(host, ".", -2),
        extension,
    ]


def _suffix_statistics(labelled: DataFrame, overall_rate: float) -> Staged:
    """Rows ``(kind, suffix, excess, frequency)``: how much more often than usual it is blocked, and how common."""
    suffixes = labelled.select(
        "blocked",
        F.posexplode(F.array(*_suffixes(F.col("url")))).alias("kind", "suffix"),
    )
    statistics = suffixes.groupBy("kind", "suffix").agg(
        F.expr(
            f"(count_if(blocked) - {overall_rate!r}D * count(1)) / (count(1) + {_SMOOTHING}) AS excess"
        ),
        F.expr("log2(count(1)) AS frequency"),
    )
    # The rate of a suffix that occurs once would only tell the trees the label of that URL.
    return stage(statistics.where("frequency > 0"), "suffix-statistics")


def _build_features(urls: DataFrame, kept: str, statistics: Staged) -> DataFrame:
    """The column ``kept``, ``url`` and then all features."""
    features = lexical_features(F.col("url"))
    for kind, (name, suffix) in enumerate(zip(_SUFFIXES, _suffixes(F.col("url")))):
        names = [f"{name}_excess", f"{name}_frequency"]
        own = (
            statistics.frame.where(F.col("kind") == kind)
            .drop("kind")
            .toDF(name, *names)
        )
        urls = skew_join(
            urls.withColumn(name, suffix), statistics.side(own), name, "left"
        )
        features |= {feature: F.zeroifnull(feature) for feature in names}
    values = F.struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )
    return urls.select(kept, "url", expand_struct(values))


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, and the suffix statistics that some of their features come from."""

    trees: boosting.BoostedTrees
    statistics: Staged


def label_by_host_words(
    pages: DataFrame, abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Weak labels ``(url, blocked)`` for a crawl that has none: a URL is blocked if its host has one of the words.

    The model never sees words, so it learns what such addresses look like and also finds those that avoid the list.
    """
    pattern = (
        f"(?<![a-z])(?:{'|'.join(map(re.escape, abuse_words)) or '(?!)'})(?![a-z])"
    )
    return pages.select(
        "url", extract_host(F.col("url")).rlike(pattern).alias("blocked")
    )


def train(
    labelled: DataFrame,
    sample_per_class: int = SAMPLE_PER_CLASS,
    options: boosting.BoostingOptions = boosting.BoostingOptions(),
) -> UrlModel:
    """Learn from rows ``(url, blocked)``. Those with a null are ignored, and repeated ones count once.

    Suffix statistics cover all rows. The trees are fitted on at most ``sample_per_class`` URLs of each label, chosen
    by their hash. Without any label, the model scores every URL one half.
    """
    distinct = (
        labelled.select("url", F.col("blocked").cast("boolean")).dropna().distinct()
    )
    known = stage(distinct, "labelled-urls", blocked="count_if(blocked)")
    sizes = {
        True: known.measures["blocked"],
        False: known.rows - known.measures["blocked"],
    }
    statistics = _suffix_statistics(known.frame, sizes[True] / max(known.rows, 1))
    samples = []
    for label, size in sizes.items():
        # Thinning first keeps the candidates for the limit few, however many tasks there are.
        draw = F.pmod(F.xxhash64("url"), F.lit(max(size, 1)))
        thinned = known.frame.where(
            (F.col("blocked") == label) & (draw < 2 * sample_per_class)
        )
        samples.append(thinned.orderBy(draw, "url").limit(sample_per_class))
    sample = stage(
        _build_features(union_all(*samples), "blocked", statistics), "url-sample"
    )
    trees = boosting.fit(sample.frame, sample.frame.columns[2:], "blocked", options)
    known.drop()
    sample.drop()
    return UrlModel(trees, statistics)


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The struct ``(rule, verdict)`` of the longest rule that fits, or null. Among equally long ones, block wins."""
    if wrong := [rule for rule in rules if rule.verdict not in ("allow", "block")]:
        raise ValueError(f"a rule must allow or block: {wrong[0]}")
    rulings = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return F.coalesce(
        *rulings, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """A row ``(page_id, host, path, rule, verdict, score)`` for each row of ``(page_id, url)``, whatever its id.

    ``rule`` is the host and path of the longest rule that fits, and decides. Where it is null, the URL is blocked
    if ``score``, the model's probability, exceeds ``threshold``. A null URL is judged as an empty one.
    """
    featured = _build_features(
        pages.select("page_id", "url"), "page_id", model.statistics
    )
    url = F.col("url")
    score = model.trees.probability().alias("score")
    scored = featured.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        score,
    )
    ruled = scored.withColumn(
        "ruling", _longest_matching_rule(rules, F.col("host"), F.col("path"))
    )
    verdict = F.coalesce(
        "ruling.verdict", F.when(F.col("score") > threshold, "block").otherwise("allow")
    )
    return ruled.select(
        "page_id", "host", "path", "ruling.rule", verdict.alias("verdict"), "score"
    )
