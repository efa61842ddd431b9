from shelfcast.llm.cli import main
from tests.llm.corpus import write_corpus
from tests.support.rows import collect_rows


def test_writes_report_as_parquet(spark, tmp_path):
    input_dir = write_corpus(tmp_path, documents=[(7, "the end"), (9, "The End.")])
    output_dir = str(tmp_path / "out")
    main(["fingerprint_classes", "--input", input_dir, "--output", output_dir])
    assert sorted(collect_rows(spark.read.parquet(output_dir))) == [
        (7, 2, 7, True),
        (9, 2, 7, False),
    ]
