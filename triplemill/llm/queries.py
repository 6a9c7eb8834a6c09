"""Jobs that run each operator on the ``documents``, ``pages`` and ``benchmark`` tables in a data directory.

The jobs return compact reports, with digests in place of rewritten texts. Call the operators directly to get the
full texts, spans and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill import folders
from triplemill.llm import language_id, pii, url_filter
from triplemill.llm.line_dedup import dedup_lines
from triplemill.llm.piece_model import load_model
from triplemill.llm.pieces import encode
from triplemill.llm.quality import evaluate_quality
from triplemill.llm.simhash import near_duplicate_groups
from triplemill.llm.substring_dedup import remove_repeats
from triplemill.llm.warc import archive_index, write_warc

URL_RULES = (
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: str | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    ``labelled_urls`` is a Parquet training table ``(url, blocked)``. If omitted, weak labels are derived from host names.
    """
    pages = read_table(spark, data_dir, "pages")
    training_data = (
        spark.read.parquet(labelled_urls)
        if labelled_urls
        else url_filter.label_by_host_words(pages)
    )
    return url_filter.classify_urls(pages, url_filter.train(training_data), URL_RULES)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that duplicate an earlier line or differ from one by a single word."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", F.size("removed").cast("long").alias("n_removed"), "removed"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and ratios, and whether it passes the quality rules."""
    metrics = evaluate_quality(read_table(spark, data_dir, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics.select(
        *leading_cols, *(name for name in metrics.columns if name not in leading_cols)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter marked ``held_out`` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    model = language_id.train(docs.where(~held_out))
    return model.predictions(docs, "doc_id", held_out.alias("held_out"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return encode(read_table(spark, data_dir, "documents"), load_model(model_path))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the always-reported kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    base_kinds = [detector.kind for detector in pii.DETECTORS if detector.always]
    return pii.find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to the new folder ``output`` (or a scratch folder) and read back the archive index."""
    folder = output or folders.allocate_scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return archive_index(spark, folder)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
owned AS (SELECT *, sha1(payload) AS hex, max(page_id) OVER (PARTITION BY payload) AS response FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, 1 + i // 4 * 5, 5))::INT >> (15 - i % 4 * 5)) & 31)
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type, nullif(response, page_id) AS refers_to
FROM owned
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word windows, and compute a digest of the remaining words."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


DEDUPLICATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS sequence
    FROM placed
),
judged AS (
    SELECT *, len(sequence) = 20 AND row_number() OVER (PARTITION BY sequence ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
