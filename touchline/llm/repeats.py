"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

Two windows of ``window`` bytes are equal if and only if the suffixes starting with them are still in the same group
after sorting to that depth. The sort processes the most significant digit first and discards singleton groups.

The first digit of a suffix is its *anchor* (a minimizer): the minimum hash of the n-grams inside its window. Equal
windows have equal anchors, so this digit never separates duplicates. Unlike a leading byte, an anchor is shared by a
long *run* of consecutive suffixes, which can be shuffled as a single row. The bytes, which form the remaining digits,
are fetched only for runs that share an anchor. Hashes are used only for grouping; equality is checked on the bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    byte_lengths,
    changes,
    flatten_bytes,
    to_list_array,
    unpack_at_each_byte,
    row_indices_at,
    concat_ranges,
    records,
    rebatch_by_group,
)
from touchline.llm.columns import content_key, text_or_empty
from touchline.llm.frames import Batches, map_batches, split_batches_by_bytes
from touchline.operators.groups import split_by_group_size
from touchline.operators.tasks import SPLITMIX_GAMMA
from touchline.storage.scratch import materialize

RADIX_DIGIT_BYTES = 4
# Hashing uses several arrays of eight bytes per suffix, which should all fit in the CPU cache.
HASH_CHUNK_BYTES = 1 << 16
# Each re-anchoring pass over a skewed group shortens its runs by roughly this factor.
RUN_SHRINKAGE = 12

SPAN_SCHEMA = "key binary, start long, stop long"
RUN_SCHEMA = f"{SPAN_SCHEMA}, anchor long"


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining ranges that double in length."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


def split_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, reach: int
) -> tuple[np.ndarray, ...]:
    """Split every row's windows into runs and return each run's row index, start, stop and anchor.

    Each anchor is chosen from ``reach`` candidate positions. A run that could contain the same window twice is
    split, so a run with a unique anchor has no repeated window.
    """
    ngram_hashes = _sliding_reduce(
        (data + np.uint64(1)) * SPLITMIX_GAMMA,
        window - reach + 1,
        lambda left, right, width: left
        * np.uint64(pow(int(SPLITMIX_GAMMA), width, 2**64))
        + right,
    )
    anchors = _sliding_reduce(
        ngram_hashes, reach, lambda left, right, _: np.minimum(left, right)
    )
    splits = np.union1d(np.flatnonzero(changes(anchors)), offsets)
    recurrences = np.setdiff1d(
        np.flatnonzero(ngram_hashes[: len(anchors)][:-1] == anchors[1:]) + 1, splits
    )
    splits = np.union1d(
        splits,
        recurrences[changes(row_indices_at(splits, recurrences), recurrences // reach)],
    )
    row_ids = row_indices_at(offsets, splits[:-1])
    starts = splits[:-1]
    stops = np.minimum(splits[1:] + window - 1, offsets[row_ids + 1])
    has_window = stops - starts >= window
    return (
        row_ids[has_window],
        starts[has_window],
        stops[has_window],
        anchors[starts[has_window]].view(np.int64),
    )


def find_duplicate_suffixes(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return suffixes whose first ``depth`` bytes match another in their group. Group IDs must be below 2**32."""
    digits = unpack_at_each_byte(data, ">u4").astype(np.uint32)
    group_ids = group_ids.astype(np.uint64)
    for offset in range(0, depth, RADIX_DIGIT_BYTES):
        sort_keys = group_ids << 32 | digits[offset:][suffixes] >> 8 * max(
            0, offset + RADIX_DIGIT_BYTES - depth
        )
        order = np.argsort(sort_keys, kind="stable")
        is_group_start = changes(sort_keys[order])
        is_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[order[is_duplicate]]
        group_ids = np.cumsum(is_group_start[is_duplicate], dtype=np.uint64)
    return suffixes


def _merged(
    starts: np.ndarray, stops: np.ndarray, row_ids: np.ndarray, overlap: int = 0
) -> tuple[np.ndarray, ...]:
    """Merge each row's spans that overlap by at least ``overlap`` bytes. Offsets count from the first row's start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    row_ids = row_ids[order]
    is_new_span = changes(row_ids) | (starts > np.roll(max_stops, 1) - overlap)
    return (
        starts[is_new_span],
        max_stops[np.roll(is_new_span, -1)],
        row_ids[is_new_span],
    )


def _merge_span_lists(
    spans: pa.Array, offsets: np.ndarray, overlap: int = 0
) -> tuple[np.ndarray, ...]:
    """Flatten the per-row span lists and merge overlapping spans with `_merged`."""
    row_ids = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (
        values.to_numpy() + offsets[row_ids] for values in spans.flatten().flatten()
    )
    return _merged(starts, stops, row_ids, overlap)


def _extract_byte_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    return to_binary_array(
        data[concat_ranges(starts, stops - starts)], lengths_to_offsets(stops - starts)
    )


def _chunk_excerpts(batches: Batches, window: int) -> Batches:
    """Split excerpts into chunks of at most `HASH_CHUNK_BYTES` windows to limit how much text is hashed at once."""
    for batch in split_batches_by_bytes(batches, limit=HASH_CHUNK_BYTES):
        if byte_lengths(batch["text"][-1:]).sum() < HASH_CHUNK_BYTES + window:
            yield batch
            continue
        yield batch[:-1]
        text = batch["text"][-1:]
        start = batch["start"][-1].as_py()
        for offset in range(0, byte_lengths(text)[0], HASH_CHUNK_BYTES):
            chunk = pc.binary_slice(
                text, offset, offset + HASH_CHUNK_BYTES + window - 1
            )
            yield pa.record_batch(
                {"key": batch["key"][-1:], "start": [start + offset], "text": chunk}
            )


def _extract_runs(
    batches: Batches, window: int, reach: int, with_bytes: bool = True
) -> Batches:
    """Split excerpts into runs. Each excerpt holds ``text`` from document ``key``, beginning at offset ``start``."""
    for batch in _chunk_excerpts(batches, window):
        data, offsets = flatten_bytes(batch["text"])
        row_ids, starts, stops, anchors = split_anchored_runs(
            data, offsets, window, reach
        )
        shift = (batch["start"].to_numpy() - offsets[:-1])[row_ids]
        runs = {
            "key": batch["key"].take(row_ids),
            "start": starts + shift,
            "stop": stops + shift,
            "anchor": anchors,
        }
        yield pa.record_batch(
            runs
            | (
                {"text": _extract_byte_slices(data, starts, stops)}
                if with_bytes
                else {}
            )
        )


def _extract_excerpts(batches: Batches, window: int) -> Batches:
    """Extract the text covered by each document's ``spans``. No window appears in more than one excerpt."""
    for batch in split_batches_by_bytes(batches):
        data, offsets = flatten_bytes(batch["text"])
        starts, stops, row_ids = _merge_span_lists(
            batch["spans"], offsets, overlap=window - 1
        )
        text = _extract_byte_slices(data, starts, stops)
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_ids),
                "start": starts - offsets[row_ids],
                "text": text,
            }
        )


def _find_spans_in_sorted_runs(batches: Batches, window: int) -> Batches:
    """Yield the spans of repeated windows. The input runs must be sorted by anchor."""
    for runs in rebatch_by_group(batches, ["anchor"]):
        # Identical runs match on every digit, so only one copy of each needs to be sorted.
        text_ids = runs["text"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            text_ids, return_index=True, return_counts=True
        )
        yield runs.select(["key", "start", "stop"]).filter(counts[text_ids] > 1)

        runs = runs.take(first_indices)
        data, offsets = flatten_bytes(runs["text"])
        n_windows = byte_lengths(runs["text"]) - window + 1
        group_ids = np.repeat(np.cumsum(changes(runs["anchor"].to_numpy())), n_windows)
        duplicates = np.sort(
            find_duplicate_suffixes(
                data, concat_ranges(offsets[:-1], n_windows), group_ids, window
            )
        )
        starts, stops, row_ids = _merged(
            duplicates, duplicates + window, row_indices_at(offsets, duplicates)
        )
        shift = (runs["start"].to_numpy() - offsets[:-1])[row_ids]
        yield pa.record_batch(
            {
                "key": runs["key"].take(row_ids),
                "start": starts + shift,
                "stop": stops + shift,
            }
        )


def _remove_spans(batches: Batches) -> Batches:
    """Remove the bytes covered by each document's ``spans``."""
    for batch in split_batches_by_bytes(batches):
        data, offsets = flatten_bytes(batch["text"])
        starts, stops, row_ids = _merge_span_lists(batch["spans"], offsets)
        n_removed = np.bincount(row_ids, stops - starts, len(batch)).astype(np.int64)
        spans = to_list_array(
            records(start=starts - offsets[row_ids], stop=stops - offsets[row_ids]),
            row_ids,
            len(batch),
        )
        remaining = to_binary_array(
            np.delete(data, concat_ranges(starts, stops - starts)),
            offsets - lengths_to_offsets(n_removed),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": spans,
                "kept": remaining,
            }
        )


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each document's distinct ``spans``. The collected array is bounded by a few spans per byte of text."""
    spans_by_key = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")
    )
    return texts.join(materialize(spans_by_key), "key", "left")


def _find_shared_anchor_runs(texts: DataFrame, window: int, reach: int) -> DataFrame:
    """Run the first pass: find the runs that share an anchor with another run and fetch their bytes."""
    full_texts = texts.select("key", F.lit(0).alias("start"), "text")
    runs = materialize(
        map_batches(
            full_texts,
            partial(_extract_runs, window=window, reach=reach, with_bytes=False),
            RUN_SCHEMA,
        )
    )
    shared_anchors = materialize(
        runs.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor")
    )
    candidates = (
        _with_spans(texts, runs.join(shared_anchors, "anchor", "left_semi"))
        .dropna(subset="spans")
        .drop("doc_id")
    )
    return map_batches(
        candidates,
        lambda batches: _extract_runs(
            _extract_excerpts(batches, window), window, reach
        ),
        f"{RUN_SCHEMA}, text binary",
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, group_runs: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of spans whose union covers exactly the repeated windows.

    A skewed group (more than ``group_runs`` runs) is never sent to a single task. Its identical runs are found by
    aggregation, and each distinct run is split again with a longer anchor, until the anchor covers the whole window.
    """
    reach = window - window // 3
    runs = _find_shared_anchor_runs(texts, window, reach)
    while True:
        non_skewed, skewed = split_by_group_size(
            materialize(runs), ["anchor"], group_runs, always=True
        )
        sorted_runs = non_skewed.repartition("anchor").sortWithinPartitions("anchor")
        yield map_batches(
            sorted_runs, partial(_find_spans_in_sorted_runs, window=window), SPAN_SCHEMA
        )
        if skewed is None:
            return
        first_occurrence = F.min(F.struct("key", "start")).alias("place")
        distinct_runs = materialize(
            skewed.groupBy("text").agg(F.count("*").alias("copies"), first_occurrence)
        )
        yield skewed.join(
            distinct_runs.filter(F.col("copies") > 1), "text", "left_semi"
        ).select("key", "start", "stop")
        if reach == 1:
            return
        reach = max(1, reach // RUN_SHRINKAGE)
        resplit_runs = partial(_extract_runs, window=window, reach=reach)
        runs = map_batches(
            distinct_runs.select("place.*", "text"),
            resplit_runs,
            f"{RUN_SCHEMA}, text binary",
        )


def remove_repeats(
    documents: DataFrame, window: int = 200, group_runs: int = 4000
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``(start, stop)`` byte
    offsets, and the ``kept`` bytes, which may begin or end mid-character. All occurrences are removed, including the
    first, even if they overlap or are in the same document. Duplicate rows therefore lose all their text, while
    texts that are null, empty or shorter than ``window`` lose nothing. ``group_runs`` limits the work per task and
    does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = documents.select(
        "doc_id",
        content_key().alias("key"),
        text_or_empty().cast("binary").alias("text"),
    )
    spans = reduce(
        DataFrame.unionByName, _find_repeated_spans(texts, window, group_runs)
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_bytes long, spans array<struct<start long, stop long>>, kept binary"
    return map_batches(_with_spans(texts, spans).drop("key"), _remove_spans, schema)
