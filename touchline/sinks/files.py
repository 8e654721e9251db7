"""Write text files with custom file names, which Spark's built-in writers do not support."""

import posixpath
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.tasks import shipped
from touchline.session import temporary_setting
from touchline.storage.folders import Folder, resolve_file_system

LINES_PER_CHUNK = 1000
# A row may contain an entire file, so limit the Arrow batches sent to Python by byte size as well as row count.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def _write_file_atomically(
    file_system: FileSystem, root: str, file_path: str, chunks: Iterable[pa.Buffer]
) -> None:
    """Write to a hidden temporary file and rename it, so a failed or retried task leaves no partial target file."""
    if any(not name or name.startswith((".", "_")) for name in file_path.split("/")):
        raise ValueError(
            f"{file_path!r} would lie outside the folder or be hidden from Spark"
        )
    target_path = posixpath.join(root, file_path)
    temp_path = posixpath.join(posixpath.dirname(target_path), f".{uuid4().hex}")
    file_system.create_dir(posixpath.dirname(target_path))
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, target_path)


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Return (path, content) for each run of rows with the same path, sliced from Arrow's contiguous ``body`` buffer."""
    path_runs = pc.run_end_encode(batch["file_path"])
    bodies = batch["body"].cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = bodies.buffers()
    boundaries = np.frombuffer(offsets, np.int64)[bodies.offset :][
        [0, *path_runs.run_ends.to_pylist()]
    ].tolist()
    return zip(
        path_runs.values.to_pylist(),
        (data[start:stop] for start, stop in pairwise(boundaries)),
        strict=True,
    )


def write_files(files: DataFrame, folder: str) -> int:
    """Write each ``body`` to its ``file_path`` under ``folder``, and return the number of files written.

    Consecutive rows with the same path within a partition are streamed into one file.
    """
    target = Folder(files.sparkSession, folder)
    target.create()
    target_uri = target.address

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(target_uri)
        file_count = 0
        for file_path, chunks in groupby(
            (chunk for batch in batches for chunk in _stretches(batch)),
            key=itemgetter(0),
        ):
            _write_file_atomically(
                file_system, root, file_path, map(itemgetter(1), chunks)
            )
            file_count += 1
        yield pa.record_batch({"written": [file_count]})

    counts = files.select("file_path", "body").mapInArrow(
        shipped(write_partition), "written bigint"
    )
    with temporary_setting(files.sparkSession, BATCH_BYTES_SETTING, str(BATCH_BYTES)):
        return counts.agg(F.sum("written")).first()[0] or 0


def write_ordered_lines(
    lines: DataFrame, headers_and_footers: DataFrame, folder: str
) -> int:
    """Write one file per ``file_path``: its ``opening``, each ``line`` by 1-based ``position``, then its ``closing``.

    Most files have no more than `LINES_PER_CHUNK` lines. Any further lines are sorted and concatenated into chunks in
    parallel. The task that writes a file streams its chunks in order and never holds them all in memory.
    """
    position = F.col("position")
    first_lines = lines.filter(position <= LINES_PER_CHUNK).select(
        "file_path", position, F.col("line").alias("body")
    )
    chunk_body = F.array_join(
        F.sort_array(F.collect_list(F.struct(position, "line")))["line"], ""
    )
    chunk_groups = lines.filter(position > LINES_PER_CHUNK).groupBy(
        "file_path", F.ceil(position / LINES_PER_CHUNK)
    )
    chunks = chunk_groups.agg(
        F.min(position).alias("position"), chunk_body.alias("body")
    ).select(first_lines.columns)
    header_footer_columns = F.explode(
        F.create_map(F.lit(0), "opening", F.lit(2**62), "closing")
    ).alias("position", "body")
    file_parts = first_lines.union(chunks).union(
        headers_and_footers.select("file_path", header_footer_columns)
    )
    return write_files(
        file_parts.repartition("file_path").sortWithinPartitions("file_path", position),
        folder,
    )
