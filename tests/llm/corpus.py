"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

from tests.support import create_arrow_table

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "findings",
    "doc_order",
    "text_hash",
    "fingerprint",
    "score",
    "kept",
    "place",
    "spans",
    "a.b",
)


def generate_words(seed, count, vocab_size=5000):
    """Generate a deterministic sequence of ``count`` random words that differs from seed to seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def join_words(*word_lists):
    return " ".join(word for words in word_lists for word in words)


def create_df_with_conflicting_columns(spark, rows, schema):
    table = create_arrow_table(rows, schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table)


def create_docs_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows, plus ``CONFLICTING_COLUMNS``."""
    return create_df_with_conflicting_columns(
        spark, rows, "doc_id bigint, text string, lang string"
    )


def create_docs_from_texts(spark, texts):
    return create_docs_df(spark, list(enumerate(texts)))


def collect_by_id(df, key="doc_id"):
    """Collect the rows as dictionaries indexed by ``key``, asserting that the keys are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
