from triplemill.llm.__main__ import main


def test_job_writes_result_to_parquet(spark, small_data, texts, tmp_path):
    main(
        ["quality_verdicts", "--input", small_data, "--result", f"{tmp_path}/verdicts"]
    )
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == len(texts)
