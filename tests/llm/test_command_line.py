from skyledger.llm.__main__ import main
from tests.llm.builders import write_corpus
from tests.support import assert_same_rows


def test_writes_query_result_to_output_folder(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, documents=[(1, "a b"), (2, "a  b")])
    main(["exact_duplicates", data_dir, "--output", f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(output_df.select("doc_id", "kept"), [(1, True), (2, False)])
