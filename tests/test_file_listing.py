"""Tests that directory listing tasks use bounded batches to limit memory usage."""

from tests.building import values, write_text_files
from touchline.sources import files


def test_large_directory_is_listed_in_small_batches(spark, tmp_path, monkeypatch):
    original_shipped = files.shipped

    def ship_with_size_check(func):
        def check_batch_sizes(batches):
            for batch in func(batches):
                if batch.num_rows > 2500:
                    raise MemoryError(f"a batch of {batch.num_rows} entries")
                yield batch

        return original_shipped(check_batch_sizes)

    monkeypatch.setattr(files, "shipped", ship_with_size_check)
    file_contents = {f"2022/{n}.json": "x" * (n % 3) for n in range(5000)}
    input_dir = write_text_files(
        tmp_path, {**file_contents, "2022/.draft.json": "x", "_hidden/1.json": "x"}
    )
    assert values(files.list_files(spark, input_dir, "json")) == sorted(
        (name, len(text)) for name, text in file_contents.items()
    )
