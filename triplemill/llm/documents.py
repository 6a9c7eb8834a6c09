"""Document keys for operators that compare documents, and helpers to join their findings back to the input.

A document is a row with ``doc_id`` (an integer) and ``text``. Its key is its id plus a hash of its text, and
*earlier* and *later* refer to the sort order of that key. Edge cases:

- Rows with the same id and text are one document. They get the same result and do not count as duplicates.
- Rows with the same id but different texts are separate documents, in an arbitrary but deterministic order.
- Null ids sort last. A null text has no words and no lines.

Input columns are packed into a struct to avoid name collisions with an operator's own columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.operators.joins import bloom_filter_join
from triplemill.operators.staging import Staged, stage

DOC_KEY = ["doc_order", "text_hash"]
DOC_KEY_SCHEMA = "doc_order long, text_hash int"

_NULL_ID_SENTINEL = (1 << 63) - 1


def key_columns() -> list[Column]:
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
            DOC_KEY[0]
        ),
        F.hash("text").alias(DOC_KEY[1]),
    ]


def doc_id_from_order(doc_order: str) -> Column:
    """Recover the original ``doc_id`` from a ``doc_order`` column."""
    return F.nullif(doc_order, F.lit(_NULL_ID_SENTINEL))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(*DOC_KEY, text)`` with the text as bytes."""
    return docs.select(*key_columns(), text_bytes())


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return ``(*DOC_KEY, row)``, where ``row`` is a struct of all input columns."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def join_findings(
    docs: DataFrame, findings: Staged, *fields: str, how: str = "left"
) -> DataFrame:
    """Return ``(*DOC_KEY, row, findings)``, with the distinct ``fields`` of each document's findings as a sorted array.

    The array size depends on the document, not the corpus. If the staged findings are small enough, they are broadcast
    and no text is shuffled; otherwise a Bloom filter keeps texts without findings out of the shuffle.
    """
    grouped = findings.frame.groupBy(DOC_KEY).agg(
        F.sort_array(F.collect_set(F.struct(*fields))).alias("findings")
    )
    joined = bloom_filter_join(pack_rows(docs), findings, DOC_KEY, how, grouped)
    return joined.withColumn("findings", F.coalesce("findings", F.array()))


def filter_duplicated_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows of a staged table whose value in ``column`` occurs more than once.

    The counts are partially aggregated before the shuffle. They are staged so that both sides of the join read
    directly from a shuffle, which lets adaptive query execution split skewed partitions.
    """
    duplicate_keys = stage(
        df.groupBy(column).count().where("count > 1").select(column), f"shared-{column}"
    )
    return df.join(duplicate_keys.side(), column, "left_semi")
