import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    generate_words,
    join_words,
    create_df_with_conflicting_columns,
)
from tests.support import create_arrow_table, to_multiset
from triplemill.llm.piece_model import load_model
from triplemill.llm.pieces import decode
from triplemill.operators.staging import stage

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_inputs(input_dir, document_rows, benchmark_rows):
    pq.write_table(
        create_arrow_table(document_rows, DOCUMENTS_SCHEMA),
        input_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table(benchmark_rows, "item_id bigint, text string"),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    text_a, text_b, text_c, text_d, benchmark_text = (
        join_words(generate_words(seed, 40)) for seed in range(5)
    )
    long_text = join_words(generate_words(9, 50_000))
    texts = [
        (1, text_a),
        (2, None),
        (3, ""),
        (4, text_a),
        (5, f"{text_b}\n{text_a}"),
        (6, text_a.replace(" ", "\n", 1)),
    ]
    texts += [
        (7, text_b.replace(" ", "\n", 3)),
        (8, f"{join_words(generate_words(8, 30))} {benchmark_text}"),
        (9, text_c),
        (9, text_c),
    ]
    rows = [(doc_id, text, "en", None, None) for doc_id, text in texts] + [
        (None, text_d),
        (10, long_text, "en"),
    ]
    input_dir = write_inputs(tmp_path, [], [(0, benchmark_text)])
    docs = source_df = create_df_with_conflicting_columns(spark, rows, DOCUMENTS_SCHEMA)
    dropped_ids_by_stage = []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = (
            to_multiset(docs.select("doc_id")),
            stage(transform(spark, docs, input_dir), name).frame,
        )
        assert docs.dtypes == source_df.dtypes
        dropped_ids_by_stage.append(
            sorted(
                doc_id for (doc_id,) in input_ids - to_multiset(docs.select("doc_id"))
            )
        )
    assert dropped_ids_by_stage == [[2, 3], [4], [7, 9], [8]]
    assert docs.where("NOT n_chars <=> length(text)").isEmpty()
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
    expected = [
        (1, text_a),
        (5, text_b),
        (6, text_a.split()[0]),
        (9, text_c),
        (None, text_d),
        (10, long_text),
    ]
    assert to_multiset(
        encoded_df.select("doc_id", decode(F.col("ids"), load_model()))
    ) == to_multiset(expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["corpus_pipeline.py", write_inputs(tmp_path, [], []), f"{tmp_path}/ids"],
    )
    corpus_pipeline.main()
    result_df = spark.read.parquet(f"{tmp_path}/ids")
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "ids", "n_tokens", "round_trips"],
        0,
    )
