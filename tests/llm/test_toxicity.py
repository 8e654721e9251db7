from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, documents, make_df, make_edge_case_rows, prose
from touchline.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grxx", "blöxx", "snarxx"]


def inject_toxic_words(text: str, positions: list[int]) -> str:
    return " ".join(
        TOXIC_WORDS[i % 3] if i in positions else word
        for i, word in enumerate(text.split())
    )


def reference_maximal_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int]]:
    """Find maximal segments by definition: take the shortest maximum-sum segment, then recurse on both sides."""
    spans = [
        (sum(scores[i:j]), i - j, i, j)
        for j in range(len(scores) + 1)
        for i in range(j)
    ]
    if not spans or max(spans)[0] <= 0:
        return []
    _, _, i, j = max(spans)
    return [
        *reference_maximal_segments(scores[:i], offset),
        (offset + i, offset + j),
        *reference_maximal_segments(scores[j:], offset + j),
    ]


@pytest.fixture(scope="module")
def model(spark):
    clean = [
        (n, inject_toxic_words(prose(n, 150), [] if n % 40 else [n % 3]), 0)
        for n in range(300)
    ]
    toxic = [
        (n, inject_toxic_words(prose(n, 150), [10, 30, 44, 90][: 3 + n % 2]), 1)
        for n in range(300, 340)
    ]
    near_duplicates = [
        (n, toxic[0][1] + " quotable" * (1 + n % 2), 1) for n in range(340, 540)
    ]
    edge_cases = [
        (600, None, 1),
        (601, "", 0),
        (None, "grxx", 0),
        (602, "grxx", None),
        (300, toxic[0][1], 0),
    ]
    rows = clean + toxic + near_duplicates + edge_cases
    return fit_toxicity(
        documents(spark, [row[:2] for row in rows]),
        make_df(spark, [row[::2] for row in rows], LABEL_SCHEMA),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-6, 6), max_size=16))
def test_maximal_segments_match_reference(scores):
    prefix_sums = [0, *accumulate(scores)]
    positions = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positions], [prefix_sums[i + 1] for i in positions]
    )
    assert [
        (positions[first], positions[last] + 1) for first, last in segments
    ] == reference_maximal_segments(scores)


def test_detects_toxic_passages_in_long_text_and_ignores_scattered_words(spark, model):
    text = prose(1000, 40_000)
    rows = [
        (
            1,
            inject_toxic_words(
                text, [500, 504, 508, 512, 516, 39_980, 39_984, 39_988, 39_995, 39_999]
            ).upper(),
        ),
        (2, inject_toxic_words(text, list(range(0, 40_000, 4000)))),
        (3, "quotable " * 20),
    ]
    dense, scattered, quoted = sorted(
        score_toxicity(documents(spark, rows), model).collect()
    )
    assert [passage[:2] for passage in dense.passages] == [(500, 517), (39_980, 40_000)]
    assert dense.score > 0.9 and scattered.score < 0.5 and quoted.score < 0.5
    assert scattered.passages == quoted.passages == []


def test_only_toxic_rows_are_dropped(spark, model):
    clean = [
        *make_edge_case_rows(1000),
        *((n, prose(n, 150)) for n in range(2000, 2050)),
    ]
    toxic = [
        (n, inject_toxic_words(prose(n, 150), [5, 40, 75])) for n in range(3000, 3020)
    ]
    docs_df = documents(spark, clean + toxic)
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        documents(spark, clean)
    )
    assert [
        0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect()
    ] == [True] * len(clean + toxic)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_joined_lexicon_scores_match_in_memory_lexicon(spark):
    clean = [(n, f"kindly {prose(n, 60)} thankful", 0) for n in range(120)]
    toxic = [
        (n, inject_toxic_words(prose(n, 60), [10, 12, 14]), 1) for n in range(120, 160)
    ]
    train_df = documents(spark, [row[:2] for row in clean + toxic])
    labels_df = make_df(spark, [row[::2] for row in clean + toxic], LABEL_SCHEMA)
    eval_clean = make_edge_case_rows(100)
    eval_toxic = [
        (20, inject_toxic_words(prose(500, 60), [5, 6, 7])),
        (None, "snarxxes blöxxing snarxxed"),
    ] * 2
    eval_df = documents(spark, eval_clean + eval_toxic)
    in_memory_model = fit_toxicity(train_df, labels_df)
    join_model = fit_toxicity(train_df, labels_df, max_words=2)
    assert len(join_model.lexicon.hashes) == 2
    assert to_multiset(drop_toxic(eval_df, join_model)) == to_multiset(
        documents(spark, eval_clean)
    )
    expected, actual = (
        to_multiset(
            (
                row.doc_id,
                round(row.score, 9),
                *(passage[:2] for passage in row.passages),
            )
            for row in scores_df.collect()
        )
        for scores_df in (
            score_toxicity(eval_df, in_memory_model),
            score_toxicity(eval_df, join_model),
        )
    )
    assert actual == expected


@pytest.mark.parametrize("labels", [[], [(6, 1)]])
def test_scores_are_zero_without_both_label_classes(spark, labels):
    docs_df = documents(spark, make_edge_case_rows(10))
    assert {
        row.score
        for row in score_toxicity(
            docs_df, fit_toxicity(docs_df, make_df(spark, labels, LABEL_SCHEMA))
        ).collect()
    } == {0}
