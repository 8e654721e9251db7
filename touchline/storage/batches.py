"""Incremental Parquet tables with one folder per batch, where write cost scales with the size of the change.

Each batch writes only its own folder, ``batch=N``, and is committed once Spark writes the success marker. A job that
fails partway therefore leaves the table unchanged, and rerunning a batch overwrites only that batch.

Rows that are looked up by key are hash-partitioned into ``bucket=B`` subfolders, so a lookup scans only the buckets
for its keys. To limit the number of folders readers must open, batches are periodically compacted into one folder,
such as ``merged=1-16``, and those are compacted in turn. Batch 0, the initial snapshot, is never rewritten; other rows
are rewritten a logarithmic number of times. The caller is responsible for expiring folders superseded by compaction.
"""

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.groups import first_row_per_group
from touchline.sinks.tables import write_table
from touchline.storage.folders import Folder
from touchline.storage.scratch import materialize_distinct_keys
from touchline.storage.sizes import hint_shuffle_join_if_large, get_bucket_count

BUCKET_COUNT_MARKER = "_buckets-"


def _folder_name(span: range) -> str:
    return f"batch={span[0]}" if len(span) == 1 else f"merged={span[0]}-{span[-1]}"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with a declared ``schema`` that supports lookups on the ``bucket_by`` columns.

    Set ``merge_every`` to None to disable compaction. If ``broadcast_bytes`` is set, reads broadcast lookup keys and
    changes only when their file size is within that threshold.
    """

    spark: SparkSession
    folder: str
    schema: str
    _: KW_ONLY
    bucket_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    merge_every: int | None = 16
    broadcast_bytes: int | None = None

    def __post_init__(self) -> None:
        if self.merge_every is not None and self.merge_every < 2:
            raise ValueError("merge_every must be at least 2")

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max((span.stop for span in self._spans(before=None)), default=0)

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write the rows of one batch."""
        self._write_batch(batch_id, df.select(self.columns))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows, or only those from batches earlier than ``before``.

        ``matching`` filters the result to the given keys and must include the ``bucket_by`` columns.
        """
        return self._narrowed([self._spans(before)], matching)[0].select(self.columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self._scan([range(batch_id, batch_id + 1)]).select(self.columns)

    @cached_property
    def _stored_fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def _bucket(self) -> Column:
        """The bucket ID expression. The bucket count is saved in the table's folder on first use and never changes."""
        markers = [
            name
            for name in Folder(self.spark, self.folder).children()
            if name.startswith(BUCKET_COUNT_MARKER)
        ]
        bucket_count = (
            int(markers[0].removeprefix(BUCKET_COUNT_MARKER))
            if markers
            else get_bucket_count(self.spark)
        )
        Folder(
            self.spark, f"{self.folder}/{BUCKET_COUNT_MARKER}{bucket_count}"
        ).create()
        keys = (
            F.col(name).cast(self._stored_fields[name].dataType)
            for name in self.bucket_by
        )
        return F.pmod(F.xxhash64(*keys), F.lit(bucket_count)).alias("bucket")

    def _spans(self, before: int | None) -> list[range]:
        """Return the batch ranges of the fewest committed folders covering all batches earlier than ``before``."""
        folder = Folder(self.spark, self.folder)
        bounds = (
            name.partition("=")[2].split("-")
            for name in folder.children()
            if "=" in name
        )
        spans = []
        for span in sorted(
            (range(int(b[0]), int(b[-1]) + 1) for b in bounds),
            key=lambda s: (s.start, -s.stop),
        ):
            is_eligible = (not spans or span.start >= spans[-1].stop) and (
                before is None or span.stop <= before
            )
            if is_eligible and folder.holds(f"{_folder_name(span)}/_SUCCESS"):
                spans.append(span)
        return spans

    def _narrowed(
        self, span_groups: Sequence[Sequence[range]], matching: DataFrame | None
    ) -> list[DataFrame]:
        """Scan each group of batch ranges, pruning buckets and filtering rows to the keys in ``matching``."""
        if matching is None or not any(span_groups):
            return [self._scan(spans) for spans in span_groups]
        keys_df, buckets = materialize_distinct_keys(matching, matching.columns), None
        if self.bucket_by:
            buckets = {
                f"bucket={row.bucket}"
                for row in keys_df.select(self._bucket).distinct().collect()
            }
        keys_df = hint_shuffle_join_if_large(keys_df, self.broadcast_bytes)
        return [
            self._scan(spans, buckets).join(keys_df, keys_df.columns, "left_semi")
            for spans in span_groups
        ]

    def _scan(
        self, spans: Sequence[range], buckets: set[str] | None = None
    ) -> DataFrame:
        """Read the stored rows, adding a ``batch`` column with the last batch ID of each row's folder."""
        stored_schema = self._stored_fields
        scans = []
        for partition_column in ("batch", "merged"):
            paths = [
                f"{self.folder}/{name}"
                for name in map(_folder_name, spans)
                if name.startswith(partition_column)
            ]
            if buckets is not None:
                paths = [
                    f"{p}/{name}"
                    for p in paths
                    for name in Folder(self.spark, p).children()
                    if name in buckets
                ]
            if paths:
                reader = self.spark.read.schema(
                    StructType(list(stored_schema)).add(partition_column, "string")
                )
                batch_id = (
                    F.substring_index(partition_column, "-", -1)
                    .cast("bigint")
                    .alias("batch")
                )
                scans.append(
                    reader.option("basePath", self.folder)
                    .parquet(*paths)
                    .select(*stored_schema.names, batch_id)
                )
        if scans:
            return reduce(DataFrame.unionByName, scans)
        return self.spark.range(0).select(
            F.inline(F.array(F.lit(None).cast(stored_schema))),
            F.col("id").alias("batch"),
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _write_batch(self, batch_id: int, df: DataFrame) -> None:
        # The current batch may be retried after a failure, so only earlier batches are safe to compact.
        compaction_size = 1
        while (
            self.merge_every
            and batch_id > 1
            and (batch_id - 1) % (compaction_size * self.merge_every) == 0
        ):
            compaction_size *= self.merge_every
        if (
            compaction_size > 1
            and len(
                spans := [
                    span
                    for span in self._spans(batch_id)
                    if span.start >= batch_id - compaction_size
                ]
            )
            > 1
        ):
            self._write_folder(
                range(spans[0].start, batch_id),
                self._merged(self._scan(spans)).drop("batch"),
            )
        self._write_folder(range(batch_id, batch_id + 1), df)

    def _write_folder(self, span: range, df: DataFrame) -> None:
        partition_by = self.partition_by
        if self.bucket_by:
            df = df.select("*", self._bucket)
            partition_by = ("bucket", *partition_by)
        write_table(
            df, f"{self.folder}/{_folder_name(span)}", partition_by, replace="folder"
        )


@dataclass(frozen=True)
class KeyedTable(BatchLog):
    """A table with one row per key, where later batches upsert or delete rows."""

    keys: list[str]

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Upsert rows by key."""
        self._write_batch(
            batch_id, df.select(*self.columns, F.lit(False).alias("removed"))
        )

    def replace(self, batch_id: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the changes as upserts and tombstones."""
        before_df, after_df = (
            df.select(*self.keys, F.struct(*self.columns).alias(name))
            for name, df in (("was", old_df), ("now", new_df))
        )
        output_columns = [
            name if name in self.keys else f"now.{name}" for name in self.columns
        ]
        changes_df = after_df.join(before_df, self.keys, "full").filter(
            ~F.col("now").eqNullSafe(F.col("was"))
        )
        self._write_batch(
            batch_id,
            changes_df.select(*output_columns, F.isnull("now").alias("removed")),
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``.

        ``matching`` filters the table by key before its batches are merged.
        """
        spans = self._spans(before)
        base_df, changes_df = self._narrowed([spans[:1], spans[1:]], matching)
        if len(spans) > 1:
            # Changes can grow without bound, so use a sort-merge join, which can spill to disk, when they are large.
            unchanged_df = base_df.join(
                hint_shuffle_join_if_large(changes_df, self.broadcast_bytes, "merge"),
                self.keys,
                "left_anti",
            )
            base_df = unchanged_df.unionByName(self._merged(changes_df))
        return base_df.filter(~F.col("removed")).select(self.columns)

    @cached_property
    def _stored_fields(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, removed boolean")

    def _merged(self, df: DataFrame) -> DataFrame:
        return first_row_per_group(df, self.keys, [F.desc("batch")])
