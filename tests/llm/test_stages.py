import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, documents, make_edge_case_rows
from touchline.llm.stages import run_stages
from touchline.storage.scratch import materialize


def with_text(spark, docs, data_dir):
    return materialize(docs.filter(F.isnotnull("text")))


def twice(spark, docs, data_dir):
    return docs.union(docs)


def failing(spark, docs, data_dir):
    return docs.withColumn(
        "text", F.raise_error("the application is stopped").cast("string")
    )


def test_rerun_skips_completed_stages_and_retries_failed_stage(spark, tmp_path):
    input_df = documents(spark, make_edge_case_rows(100))
    with pytest.raises(PySparkException, match="is stopped"):
        run_stages(
            [("filled", with_text), ("doubled", failing)], input_df, "", str(tmp_path)
        )
    # Simulate a partial file left by an interrupted write.
    partial_file = tmp_path / "doubled/attempt=1/part-0.parquet"
    partial_file.parent.mkdir(parents=True, exist_ok=True)
    partial_file.write_text("half a file")

    result = run_stages(
        [("filled", failing), ("doubled", twice)], input_df, "", str(tmp_path)
    )
    expected = to_multiset(input_df.filter(F.isnotnull("text")))
    assert to_multiset(result.rows) == expected + expected
    assert result.figures == {"filled": 12, "doubled": 24} and partial_file.exists()


def test_empty_input_preserves_columns(spark, tmp_path):
    empty_df = documents(spark, [])
    result = run_stages(
        [("filled", with_text), ("doubled", twice)], empty_df, "", str(tmp_path)
    )
    assert result.rows.columns == empty_df.columns and result.figures == {
        "filled": 0,
        "doubled": 0,
    }


def test_rejects_duplicate_stage_names(spark, tmp_path):
    with pytest.raises(ValueError, match="different names"):
        run_stages(
            [("same", with_text), ("same", twice)],
            documents(spark, []),
            "",
            str(tmp_path),
        )
