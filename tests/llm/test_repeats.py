import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, prose
from touchline.llm.arrays import flatten_bytes
from touchline.llm.repeats import (
    split_anchored_runs,
    find_duplicate_suffixes,
    remove_repeats,
)


def reference_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    results = []
    for row, text in zip(rows, texts, strict=True):
        repeat_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                repeat_mask[pos : pos + window] = True
        runs = (
            list(positions)
            for is_repeat, positions in groupby(
                range(len(text)), repeat_mask.tolist().__getitem__
            )
            if is_repeat
        )
        retained_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results.append(
            (
                row[0],
                len(text),
                tuple((run[0], run[-1] + 1) for run in runs),
                retained_bytes,
            )
        )
    return results


def assert_matches_reference(spark, rows: list[tuple], window: int, **options) -> None:
    result_rows = remove_repeats(documents(spark, rows), window, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert to_multiset(actual) == to_multiset(reference_remove_repeats(rows, window))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_runs_cover_each_window_once_and_duplicates_share_an_anchor(
    texts, window, reach
):
    data, bounds = flatten_bytes(pa.array(texts))
    runs = list(
        zip(*split_anchored_runs(data, bounds, window, min(reach, window)), strict=True)
    )
    window_anchors = [
        (pos, anchor)
        for _, start, stop, anchor in runs
        for pos in range(start, stop - window + 1)
    ]
    assert [pos for pos, _ in window_anchors] == [
        pos
        for start, stop in pairwise(bounds)
        for pos in range(start, stop - window + 1)
    ]
    window_counts = Counter(
        (data[pos : pos + window].tobytes(), anchor) for pos, anchor in window_anchors
    )
    assert len(window_counts) == len(
        {window_bytes for window_bytes, _ in window_counts}
    )
    runs_per_anchor = Counter(run[3] for run in runs)
    assert all(
        runs_per_anchor[anchor] > 1
        for (_, anchor), count in window_counts.items()
        if count > 1
    )


@settings(deadline=None)
@given(st.text("ab\x00", max_size=80), st.integers(1, 11))
def test_radix_grouping_finds_duplicate_windows(text, depth):
    suffixes = np.arange(max(0, len(text) - depth + 1))
    window_counts = Counter(text[pos : pos + depth] for pos in suffixes)
    actual = find_duplicate_suffixes(
        np.frombuffer(text.encode(), np.uint8), suffixes, np.zeros_like(suffixes), depth
    )
    assert sorted(actual) == [
        pos for pos in suffixes if window_counts[text[pos : pos + depth]] > 1
    ]


def test_matches_reference_on_edge_cases_and_passages_near_threshold(spark):
    below_threshold = prose(20, 99)[:199]
    at_threshold = prose(21, 99)[:200]
    repeated = prose(22, 70)
    rows = [
        *make_edge_case_rows(),
        *((20 + n, f"{n}{below_threshold}{n}") for n in (1, 2)),
        *((30 + n, f"{n}{at_threshold}{n}") for n in (1, 2)),
        (40, f"{repeated} é {repeated}"),
        (41, prose(23, 99)[:100]),
        (42, prose(23, 99)[100:200]),
        (43, prose(23, 99)),
    ]
    assert_matches_reference(spark, rows, 200)


def test_skewed_groups_match_reference(spark):
    passage, rng = prose(5, 8), random.Random(0)
    rows = [
        (n, "".join(rng.choices("ab", k=9)) + passage + "".join(rng.choices("ab", k=9)))
        for n in range(40)
    ]
    assert_matches_reference(
        spark, [*rows, (50, "ab" * 200), (51, passage)], len(passage) + 6, group_runs=2
    )


def test_handles_empty_input_and_rejects_zero_window(spark):
    assert_matches_reference(spark, [], 200)
    with pytest.raises(ValueError, match="window"):
        remove_repeats(documents(spark, []), 0)
