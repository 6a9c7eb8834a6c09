import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_id, create_df_with_conflicting_columns
from tests.support import to_multiset, create_df, collect_tuples
from triplemill.llm import boosting, queries, url_filter
from triplemill.llm.url_filter import Rule


def create_pages_df(spark, rows):
    return create_df_with_conflicting_columns(
        spark, rows, "page_id bigint, url string, blocked boolean, host string"
    )


def generate_url(rng):
    """Return ``(url, blocked)``. Blocked URLs have a random host, many parameters, or one specific ordinary-looking TLD."""
    category = rng.randrange(6)
    host = (
        "".join(rng.choices("abcxyz0123456789", k=14))
        if category == 0
        else rng.choice(["news", "encyclopaedia"])
    )
    query = "&".join(
        f"{name}=x" for name in "abcde"[: 5 if category == 1 else rng.randrange(3)]
    )
    return (
        f"https://{host}.example.{'bbb' if category == 2 else 'ddd'}/{'page/' * rng.randrange(5)}?{query}",
        category <= 2,
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return url_filter.train(
        create_pages_df(spark, [(1, None, True), (2, "https://a.example/", None)])
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    long_path = "/de/" + "x" * 200_000
    cases = {
        "https://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "https://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
        "https://É.botnet/a\nb#/c": ("É.botnet", "/a\nb", None, "allow"),
        f"https://a.example.com{long_path}": (
            "a.example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_by_id(
        url_filter.classify_urls(
            create_pages_df(spark, enumerate(cases)), untrained, queries.URL_RULES
        ),
        "page_id",
    )
    assert [tuple(actual[i].values())[1:] for i in range(len(cases))] == [
        (*row, 0.5) for row in cases.values()
    ]


def test_handles_tied_rules_duplicate_rows_and_empty_input(spark, untrained):
    rules = [Rule("block", "org"), Rule("allow", "org")]
    result_df = url_filter.classify_urls(
        create_pages_df(spark, [(None, "http://a.org/")] * 2), untrained, rules
    )
    assert to_multiset(result_df.select("page_id", "verdict")) == {(None, "block"): 2}
    assert url_filter.classify_urls(create_pages_df(spark, []), untrained).count() == 0


def test_lexical_features(spark):
    url = "http://a-1.b.org/x/22/?p=1&q#r&s"
    entropy = -sum(
        url.count(c) / len(url) * math.log2(url.count(c) / len(url)) for c in set(url)
    )
    features = url_filter.lexical_features(F.col("url")).values()
    actual = collect_tuples(
        create_df(spark, [(url,), (None,)], "url string").select(*features)
    )
    assert actual == [
        pytest.approx((len(url), 9, 3, 1, 2, 4 / len(url), entropy, 2)),
        (0,) * 8,
    ]


def test_boosting_fits_labels_that_a_single_stump_cannot(spark):
    train_df = spark.range(216).selectExpr(
        "id % 6 a", "id div 6 % 6 b", "id div 36 c", "a > 3 OR b > 3 OR c > 3 AS label"
    )
    model = boosting.fit(
        train_df,
        ["a", "b", "c"],
        "label",
        boosting.BoostingOptions(trees=6, depth=1, learning_rate=1),
    )
    assert train_df.where((model.probability() > 0.5) != F.col("label")).count() == 0


def test_accuracy_on_held_out_urls(spread):
    rng = random.Random(0)
    rows = [(page_id, *generate_url(rng)) for page_id in range(1500)]
    model = url_filter.train(
        create_pages_df(spread, rows[:1000]),
        sample_per_class=300,
        options=boosting.BoostingOptions(trees=3),
    )
    predictions = collect_by_id(
        url_filter.classify_urls(create_pages_df(spread, rows[1000:]), model), "page_id"
    )
    assert (
        sum(
            (predictions[page_id]["verdict"] == "block") == blocked
            for page_id, _, blocked in rows[1000:]
        )
        >= 490
    )


def test_job_blocks_abusive_hosts_with_no_matching_rule(spark, medium_data):
    host_verdicts = collect_tuples(
        queries.url_verdicts(spark, medium_data)
        .where("rule IS NULL")
        .select("host", "verdict")
    )
    assert {verdict for _, verdict in host_verdicts} == {"allow", "block"}
    for host, verdict in host_verdicts:
        assert (verdict == "block") == any(
            word in url_filter.ABUSE_WORDS for word in host.replace("-", ".").split(".")
        )
