"""Read folders of text files as DataFrames. ``file_path`` is always relative to the input folder."""

import os
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from touchline.operators.tasks import shipped
from touchline.storage.folders import Folder, resolve_file_system
from touchline.storage.sizes import get_shuffle_partitions

SCHEME_AND_AUTHORITY = r"\A[^:/]+:(//[^/]*)?"
# Maximum input size per streaming micro-batch. Remaining files are deferred to later micro-batches.
TRIGGER_BYTES = 32 << 30
BLOCK_BYTES = 256 << 10
BLOCKS_PER_BATCH = 32
PROBE_BYTES = 4096
ENTRIES_PER_BATCH = 2000


def _build_reader(spark: SparkSession, extension: str) -> DataFrameReader:
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*.{extension}")


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    # Escape plus signs: they are literal in a URI, but url_decode would convert them to spaces.
    encoded_path = F.replace(
        F.regexp_replace("_metadata.file_path", SCHEME_AND_AUTHORITY, ""),
        F.lit("+"),
        F.lit("%2B"),
    )
    start = len(Folder(spark, folder).path.rstrip("/")) + 2
    return F.substr(F.url_decode(encoded_path), F.lit(start)).alias("file_path")


def scan_files(
    spark: SparkSession, folder: str, extension: str, max_bytes: int | None = None
) -> DataFrame:
    """Return the ``file_path`` and full ``body`` of each non-empty file no larger than ``max_bytes``."""
    files_df = _build_reader(spark, extension).text(folder, wholetext=True)
    if max_bytes is not None:
        files_df = files_df.filter(F.col("_metadata.file_size") <= max_bytes)
    return files_df.select(
        _relative_file_path(spark, folder), F.col("value").alias("body")
    )


def scan_lines(
    spark: SparkSession, folder: str, extension: str, above_bytes: int = 0
) -> DataFrame:
    """Read files larger than ``above_bytes`` as ``file_path`` and ``line`` rows, splitting them across tasks.

    ``block`` is the start offset of the line's file split, and ``serial`` increases monotonically within a split.
    Neither is guaranteed to be stable across scans of the same files.
    """
    lines_df = _build_reader(spark, extension).text(folder, lineSep="\n")
    return lines_df.filter(F.col("_metadata.file_size") > above_bytes).select(
        _relative_file_path(spark, folder),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
    )


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip this file or folder as hidden."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _list_children(
    file_system: FileSystem, path: str
) -> Iterator[tuple[str, int | None]]:
    """Yield the name and size of each direct child of a folder. The size is None for subfolders."""
    if isinstance(file_system, LocalFileSystem):
        # PyArrow loads the whole listing at once, whereas os.scandir iterates over a local folder lazily.
        with os.scandir(path) as entries:
            for entry in entries:
                # A temporary file may be renamed while its folder is being listed.
                with suppress(FileNotFoundError):
                    yield entry.name, None if entry.is_dir() else entry.stat().st_size
    else:
        yield from (
            (entry.base_name, entry.size)
            for entry in file_system.get_file_info(FileSelector(path))
        )


def _list_entries(
    file_system: FileSystem, root: str, folder: str, recursive: bool
) -> Iterator[dict]:
    for name, size in _list_children(file_system, f"{root}/{folder}"):
        if _is_hidden(name):
            continue
        if size is None and recursive:
            yield from _list_entries(file_system, root, f"{folder}{name}/", recursive)
        else:
            yield {
                "file_path": folder + name + ("/" if size is None else ""),
                "size": size,
            }


def _expand_folders(
    entries_df: DataFrame, address: tuple[str, str], recursive: bool
) -> DataFrame:
    """Replace each folder entry (``file_path`` is empty or ends in a slash) with the folder's contents."""

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(address)
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            folders = batch["file_path"].filter(batch["size"].is_null()).to_pylist()
            child_entries = (
                entry
                for folder in folders
                for entry in _list_entries(file_system, root, folder, recursive)
            )
            for chunk in batched(child_entries, ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(chunk), batch.schema)

    return entries_df.mapInArrow(shipped(expand_partition), entries_df.schema)


def list_files(
    spark: SparkSession, folder: str, extension: str, levels: int = 1
) -> DataFrame:
    """List the ``file_path`` and ``size`` of every file on the executors, without collecting to the driver.

    Subfolders in the first ``levels`` levels are repartitioned. Deeper ones are listed by the task that finds them.
    """
    address = Folder(spark, folder).address
    root_entry = F.lit("").alias("file_path"), F.lit(None).cast("long").alias("size")
    entries_df = spark.range(1, numPartitions=1).select(*root_entry)
    for _ in range(levels):
        entries_df = _expand_folders(entries_df, address, recursive=False).repartition(
            spark.sparkContext.defaultParallelism
        )
    return _expand_folders(entries_df, address, recursive=True).filter(
        F.col("file_path").endswith(f".{extension}")
    )


def _find_line_start(file: pa.NativeFile, offset: int, separator: bytes) -> int:
    """Return the position of the first line starting at or after ``offset``, or the file size if there is none."""
    size = file.size()
    if not 0 < offset < size:
        return min(offset, size)
    for start in range(max(0, offset - len(separator)), size, PROBE_BYTES):
        if (
            separator_index := file.read_at(PROBE_BYTES + len(separator), start).find(
                separator
            )
        ) >= 0:
            return start + separator_index + len(separator)
    return size


def read_lines(
    files_df: DataFrame, folder: str, separator: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``file_path`` and ``line`` for each non-empty line in the files listed by `list_files`.

    Unlike Spark's readers, which collect every file status in one JVM, this keeps the listing on the executors. Large
    files are split across tasks, each reading the lines that start in its blocks. Separators must not overlap.
    """
    address = Folder(files_df.sparkSession, folder).address

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(address)

        def read_block(file_path: str, offset: int) -> dict[str, str | bytes]:
            with file_system.open_input_file(f"{root}/{file_path}") as file:
                start, stop = (
                    _find_line_start(file, boundary, separator.encode())
                    for boundary in (offset, offset + block_bytes)
                )
                return {
                    "file_path": file_path,
                    "text": file.read_at(stop - start, start),
                }

        blocks = (read_block(**row) for batch in batches for row in batch.to_pylist())
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(blocks, BLOCKS_PER_BATCH)
        )

    offsets = F.explode(
        F.sequence(
            F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(block_bytes)
        )
    )
    offsets_df = files_df.select("file_path", offsets.alias("offset")).repartition(
        get_shuffle_partitions(files_df.sparkSession)
    )
    blocks_df = offsets_df.mapInArrow(
        shipped(read_blocks), "file_path string, text binary"
    )
    lines = F.array_remove(
        F.split(F.col("text").cast("string"), re.escape(separator)), ""
    )
    return blocks_df.select("file_path", F.explode(lines).alias("line"))


def find_empty_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return ``file_path`` and ``body`` for zero-byte files, which failed downloads leave behind and scans skip."""
    return (
        list_files(spark, folder, extension)
        .filter(F.col("size") == 0)
        .select("file_path", F.lit("").alias("body"))
    )


def read_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return the ``file_path`` and full ``body`` of every file, including empty files."""
    return scan_files(spark, folder, extension).unionByName(
        find_empty_files(spark, folder, extension)
    )


def stream_files(
    spark: SparkSession, folder: str, extension: str, trigger_bytes: int = TRIGGER_BYTES
) -> DataFrame:
    """Stream each file once as it arrives, with the same schema as `scan_files`."""
    reader = spark.readStream.option("maxBytesPerTrigger", trigger_bytes)
    files_df = reader.text(
        folder,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{extension}",
    )
    return files_df.select(
        _relative_file_path(spark, folder), F.col("value").alias("body")
    )
