"""Tests for the corpus query CLI."""

from casewatch.llm.__main__ import main
from tests.llm.made_up import make_documents


def test_cli_writes_query_result(spark, tmp_path):
    make_documents(spark, ["a b c", "A  b c", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["near_duplicates", "--data", str(tmp_path), "--output", f"{tmp_path}/result"])
    rows = sorted(spark.read.parquet(f"{tmp_path}/result").collect())
    assert [row.component_id for row in rows] == [0, 0, 2]
    assert rows[2].fingerprint == "0" * 16
