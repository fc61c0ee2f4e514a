from packetloom.llm.__main__ import main


def test_writes_output_to_directory_named_after_report(spark, sample_data, tmp_path):
    main(["page_texts", str(sample_data / "sf0.001"), str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path / "page_texts")).filter("n_chars > 0").count()
        == 50
    )
