"""Tests that file writer tasks hold only a few megabytes in memory at a time."""

from touchline.sinks import files


def test_large_bodies_are_sent_to_python_in_small_batches(spark, tmp_path, monkeypatch):
    original_stretches = files._stretches

    def check_batch_size(batch):
        if batch.nbytes > 4_000_000:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return original_stretches(batch)

    monkeypatch.setattr(files, "_stretches", check_batch_size)
    files_df = spark.range(100, numPartitions=1).selectExpr(
        "id || '.json' file_path", "repeat('x', 200000) body"
    )
    assert files.write_files(files_df, str(tmp_path)) == 100
    assert [path.stat().st_size for path in tmp_path.glob("*.json")] == [200_000] * 100


def test_body_exceeding_batch_size_is_not_truncated(spark, tmp_path):
    files_df = spark.range(1).selectExpr(
        "'long.json' file_path", "repeat('x', int(id) + 5000000) body"
    )
    assert files.write_files(files_df, str(tmp_path)) == 1
    assert (tmp_path / "long.json").stat().st_size == 5_000_000
