import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, documents, make_df, make_edge_case_rows, prose
from touchline.llm.decontamination import (
    Decontaminator,
    BenchmarkIndex,
    find_closest_substring,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_substring_distance(item: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for pos, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (item_word != text_word),
                    prev_row[pos + 1] + 1,
                    row[pos] + 1,
                )
            )
    return min(row), int(np.argmin(row))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([["zzz"], [], ["zzz", words[pos]]])
    return " ".join(words)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_closest_substring_matches_reference_edit_distance(item, text):
    assert find_closest_substring(item, text) == reference_substring_distance(
        item, text
    )


@pytest.mark.parametrize(
    ("edit_rate", "least_recall"), [(0, 1), (0.1, 0.98), (0.2, 0.95)]
)
def test_recall_against_brute_force(edit_rate, least_recall):
    rng = random.Random(1)
    items = [prose(n, 5 + n) for n in range(75)]
    index = BenchmarkIndex.of(
        pa.array(items), edit_rate=0.2, recall=0.95, least_words=5, seed=0
    )
    edited_items = [
        apply_random_edits(item, int(edit_rate * len(item.split())), rng)
        for item in items * 4
    ]
    texts = [
        f"{prose(500 + n, n % 7)} {leak} {prose(900 + n, n % 5)}"
        for n, leak in enumerate(edited_items)
    ]
    results = index.search(pa.array(texts), names=pa.array(range(75))).to_pylist()
    detected_leaks = [
        {leak["item"]: leak["edits"] for leak in leaks} for leaks in results
    ]
    assert (
        np.mean([n % 75 in leaks for n, leaks in enumerate(detected_leaks)])
        >= least_recall
    )
    for text, leaks in zip(texts, detected_leaks, strict=True):
        for item, edits in leaks.items():
            assert (
                edits
                == reference_substring_distance(items[item].split(), text.split())[0]
                <= 0.2 * (5 + item)
            )


@pytest.mark.parametrize("anywhere", [True, False], ids=["anywhere", "in the middle"])
@pytest.mark.parametrize("inserted", [True, False], ids=["inserted", "deleted"])
def test_recall_with_contiguous_edits(inserted, anywhere):
    rng, texts = random.Random(2), []
    items = [prose(n, 30 + n % 35) for n in range(210)]
    index = BenchmarkIndex.of(
        pa.array(items), edit_rate=0.2, recall=0.95, least_words=5, seed=0
    )
    for n, words in enumerate(map(str.split, items)):
        num_edits = len(words) // 5
        pos = (
            rng.randrange(len(words) - num_edits)
            if anywhere
            else (len(words) - num_edits) // 2
        )
        leak = (
            [*words[:pos], *["zzz"] * num_edits, *words[pos:]]
            if inserted
            else words[:pos] + words[pos + num_edits :]
        )
        texts.append(
            f"{prose(500 + n, n % 17)} {' '.join(leak)} {prose(900 + n, n % 13)}"
        )
    results = index.search(pa.array(texts), names=pa.array(range(210))).to_pylist()
    edits_by_item = {
        n: leak["edits"]
        for n, leaks in enumerate(results)
        for leak in leaks
        if leak["item"] == n
    }
    assert len(edits_by_item) >= 0.95 * len(items)
    assert edits_by_item == {
        n: reference_substring_distance(items[n].split(), texts[n].split())[0]
        for n in edits_by_item
    }


def test_long_item_matches_only_within_total_edit_budget():
    item = prose(0, 5000)
    index = BenchmarkIndex.of(
        pa.array([item]), edit_rate=0.2, recall=0.95, least_words=5, seed=0
    )
    suffixes = (item.split(" ", num_dropped)[-1] for num_dropped in (900, 1001))
    texts = [
        f"{prose(1, 99)} {apply_random_edits(item, 1000, random.Random(0))}",
        *suffixes,
    ]
    edited_leaks, truncated_leaks, too_short_leaks = index.search(
        pa.array(texts), names=pa.array([7])
    ).to_pylist()
    assert [leak["item"] for leak in edited_leaks] == [7] and too_short_leaks == []
    assert truncated_leaks == [
        {"item": 7, "item_words": 5000, "edits": 900, "stop": 4100}
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_detects_and_drops_leaks_among_edge_case_rows(spark, block_bytes):
    first_item = prose(70, 30)
    second_item = prose(71, 12)
    words = first_item.split()
    benchmark_df = make_df(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (None, second_item),
            (3, None),
            (4, "one"),
            (5, prose(72, 50)),
        ],
        ITEM_SCHEMA,
    )
    contaminated_rows = [
        *[(20, f"{prose(73, 200_000)} “{first_item.upper()}”!")] * 2,
        (
            None,
            ",\n".join([*words[:9], "changed", *words[10:]])
            + f" {second_item} {second_item}",
        ),
    ]
    clean_rows = [
        *make_edge_case_rows(100),
        (20, " ".join(words[:15])),
        (21, " ".join(words[15:])),
        (22, " ".join(reversed(words))),
        (
            23,
            " ".join(
                "changed" if pos % 4 == 2 else word for pos, word in enumerate(words)
            ),
        ),
    ]
    decontaminator = Decontaminator(benchmark_df, block_bytes=block_bytes)
    docs = documents(spark, contaminated_rows + clean_rows)
    assert to_multiset(decontaminator.leaks(docs)) == {
        (20, 1, 30, 0, 200_030): 2,
        (None, 1, 30, 1, 30): 1,
        (None, None, 12, 0, 42): 1,
    }
    assert to_multiset(decontaminator.drop_leaks(docs)) == to_multiset(
        documents(spark, clean_rows)
    )


def test_short_items_require_exact_match_and_skipped_items_are_logged(spark, caplog):
    # These items and texts are synthetic test data.
    phrase = "define orbital eccentricity"
    clause = "蓝色的河流经过几座城市"
    clauses = "春天，夏天，秋天，冬天，晴天"
    benchmark_df = make_df(
        spark, enumerate([phrase, clause, clauses, "yes or no", None]), ITEM_SCHEMA
    )
    contaminated_rows = [
        (0, f"Now: {phrase.upper()}! {phrase}"),
        (1, f"你好，请问{clause}呢"),
        (2, f"我爱{clauses}也好"),
    ]
    clean_rows = [
        (3, f"re{phrase}"),
        (4, f"{phrase}s"),
        (5, "define orbital"),
        (6, "eccentricity"),
        (7, "yes or no"),
    ]
    docs = documents(spark, contaminated_rows + clean_rows + make_edge_case_rows(10))
    assert to_multiset(Decontaminator(benchmark_df).leaks(docs)) == to_multiset(
        [(0, 0, 3, 0, 4), (1, 1, 1, 0, 2), (2, 2, 5, 0, 5)]
    )
    assert "2 of 5 benchmark items" in caplog.text
    assert to_multiset(Decontaminator(benchmark_df).drop_leaks(docs)) == to_multiset(
        documents(spark, clean_rows + make_edge_case_rows(10))
    )
    assert (7, 3, 3, 0, 3) in to_multiset(
        Decontaminator(benchmark_df, least_bytes=1).leaks(docs)
    )


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs = documents(spark, make_edge_case_rows(10))
    assert to_multiset(
        Decontaminator(make_df(spark, [], ITEM_SCHEMA)).drop_leaks(docs)
    ) == to_multiset(docs)
    assert (
        Decontaminator(make_df(spark, [(1, prose(0, 20))], ITEM_SCHEMA))
        .leaks(documents(spark, []))
        .collect()
        == []
    )
