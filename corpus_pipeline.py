"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the input directory. Every stage except the last
preserves its input schema, including any extra columns, and all stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill import folders, settings
from triplemill.llm import language_id
from triplemill.llm.decontamination import drop_contaminated
from triplemill.llm.line_dedup import drop_duplicate_lines
from triplemill.llm.piece_model import load_model
from triplemill.llm.pieces import encode
from triplemill.llm.queries import read_table
from triplemill.llm.simhash import drop_near_duplicates
from triplemill.operators.staging import stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents that match no known language.

    Null texts and texts with no letters are dropped. A null ``lang`` only excludes a document from training.
    """
    return language_id.filter_identified(docs, language_id.train(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within one word edit of an earlier line, and drop documents that become empty.

    ``n_chars`` is recomputed from the new text. Null and blank texts are kept, and duplicate rows get the same result.
    """
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. All texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row into ``(doc_id, ids, n_tokens, round_trips)``. A null text produces null outputs."""
    return encode(docs, load_model())


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed under ``spark.checkpoint.dir``, so completed stages survive executor loss.
    A stage's temporary tables and the previous checkpoint are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, transform in STAGES:
        with folders.scratch_scope(spark) as retained_paths:
            checkpoint = stage(transform(spark, docs, sf_dir), name)
            retained_paths.update(checkpoint.paths)
        if previous_checkpoint:
            previous_checkpoint.drop()
        docs = checkpoint.frame
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("result", help="new folder for the token ids as Parquet")
    args = parser.parse_args()
    spark = settings.build_session("corpus-pipeline")
    with folders.scratch_scope(spark):
        run(spark, args.input).write.parquet(args.result)


if __name__ == "__main__":
    main()
