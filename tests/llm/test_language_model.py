import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, prose, split
from touchline.llm.arrays import lengths_to_offsets
from touchline.llm.hidden_markov import HiddenMarkovModel
from touchline.llm.language_model import ENDINGS, fit_language_model

HMM = HiddenMarkovModel.from_counts(
    np.random.default_rng(0).gamma(1, 9, size=3 + 9 + 12), states=3
)
SEQUENCES = [[0, 3], [], [1, 1, 2, 0, 3], [2], [3, 0, 0, 1, 2]]
SYMBOLS = np.array(sum(SEQUENCES, []))
BOUNDS = lengths_to_offsets([len(sequence) for sequence in SEQUENCES])


def compute_path_probabilities(sequence: list[int]) -> dict[tuple, float]:
    return {
        path: math.prod(HMM.initial[list(path[:1])])
        * math.prod(HMM.transitions[transition] for transition in pairwise(path))
        * math.prod(
            HMM.emissions[emission] for emission in zip(sequence, path, strict=True)
        )
        for path in product(range(3), repeat=len(sequence))
    }


def reference_unigram_scores(
    training_rows: list[tuple], rows: list[tuple]
) -> list[tuple]:
    counts = Counter(token for row in training_rows for token in [*split(row[1]), ""])
    total = counts.total() + 0.1 * (len(counts) + 1)
    tokenized_docs = [[*split(row[1]), ""] for row in rows]
    return [
        (
            row[0],
            len(tokens),
            sum(t in counts for t in tokens),
            sum(math.log10((counts[t] + 0.1) / total) for t in tokens),
        )
        for row, tokens in zip(rows, tokenized_docs, strict=True)
    ]


def assert_unigram_scores(actual: list[tuple], expected: list[tuple]) -> None:
    actual_sorted, expected_sorted = (
        sorted(rows, key=lambda row: (str(row[0]), *row[1:]))
        for rows in (actual, expected)
    )
    assert [row[:3] for row in actual_sorted] == [row[:3] for row in expected_sorted]
    assert [row[3] for row in actual_sorted] == pytest.approx(
        [row[3] for row in expected_sorted], rel=1e-10, abs=1e-9
    )


def test_forward_algorithm_matches_brute_force():
    expected = [
        math.log10(sum(compute_path_probabilities(sequence).values()))
        for sequence in SEQUENCES
    ]
    assert HMM.log_likelihoods(SYMBOLS, BOUNDS) == pytest.approx(expected, rel=1e-12)


def test_expected_counts_match_brute_force():
    counts = np.zeros((1 + 3 + 4, 3))
    for sequence in filter(None, SEQUENCES):
        path_probs = compute_path_probabilities(sequence)
        for path, prob in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(
                counts, (row_indices, path + path), prob / sum(path_probs.values())
            )
    assert HMM.expected_counts(SYMBOLS, BOUNDS) == pytest.approx(
        counts.ravel(), rel=1e-5
    )


def test_edge_case_scores_match_reference(spark):
    training_rows = [*make_edge_case_rows(), (19, f"{'x' * 5000} " * 999)]
    rows = [*make_edge_case_rows(), (20, "unseen-word again One")]
    model = fit_language_model(
        documents(spark, training_rows),
        states=2,
        passes=1,
        own_symbols=10,
        held_tokens=40,
    )
    scored_rows = model.score(documents(spark, rows)).collect()
    assert_unigram_scores(scored_rows, reference_unigram_scores(training_rows, rows))
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    assert len(model.alphabet.tokens) <= 40 and model.alphabet.tokens.nbytes < 1000

    counts = Counter(
        token
        for row in training_rows
        for token in [*(f"{word} " for word in split(row[1])), ""]
    )
    assert model.alphabet.masses.sum() == pytest.approx(
        counts.total() + 0.1 * (len(counts) + ENDINGS)
    )
    tokens = ["unseen-word ", "again ", "one ", ""]
    forward_probs = model.chain.initial
    for token, symbol in zip(
        tokens, model.alphabet.look_up(pa.array(tokens, pa.binary()))[0], strict=True
    ):
        prob_given_symbol = (counts[token] + 0.1) / model.alphabet.masses[symbol]
        forward_probs = (
            forward_probs * model.chain.emissions[symbol] * prob_given_symbol
        ) @ model.chain.transitions
    assert [row.score for row in scored_rows if row.doc_id == 20] == [
        pytest.approx(math.log10(forward_probs.sum()))
    ]


def test_hmm_captures_word_order_unlike_unigram_baseline(spark):
    training_rows = [(n, prose(n, 150, "abc" if n % 2 else "xyz")) for n in range(80)]
    words = f"{prose(100, 60, 'abc')} {prose(101, 60, 'xyz')}".split()
    held_out_rows = [
        (0, " ".join(words)),
        (1, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    model = fit_language_model(documents(spark, training_rows))
    ordered, shuffled = sorted(model.score(documents(spark, held_out_rows)).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > max(ordered.base_score, shuffled.score) + 15


def test_handles_empty_training_and_scoring_inputs(spark):
    model = fit_language_model(documents(spark, []), passes=1)
    assert_unigram_scores(
        model.score(documents(spark, make_edge_case_rows(10))).collect(),
        reference_unigram_scores([], make_edge_case_rows(10)),
    )
    assert model.score(documents(spark, [])).collect() == []
