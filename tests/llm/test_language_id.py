from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, prose
from touchline.llm.language_id import (
    LanguageIdentifier,
    build_codewords,
    fit_language_identifier,
    identify_languages,
)

# Synthetic languages with overlapping alphabets.
ALPHABETS = {
    "aa": "abcdef",
    "bb": "cdefgh",
    "cc": "efghij",
    "dd": "ghijkl",
    "ee": "abijkl",
    "ff": "абвгде",
}


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (3, 2), (4, 4), (5, 4), (16, 8), (40, 32)]
)
def test_codewords_have_expected_min_hamming_distance_and_no_constant_bits(
    languages, distance
):
    codewords = build_codewords(languages)
    assert (
        min((first != second).sum() for first, second in combinations(codewords, 2))
        == distance
    )
    assert (codewords.min(axis=0) == -1).all() and (codewords.max(axis=0) == 1).all()


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(16)
    corrupted_margins = codewords[5] * np.where(np.arange(15) < 3, -9.0, 9.0)
    tied_margins = 4.0 * (codewords[2] + codewords[7])
    decoder = LanguageIdentifier([], codewords, None, np.full(codewords.shape, 1 / 15))
    corrected, tied = decoder.decode(
        np.stack([corrupted_margins, tied_margins])
    ).to_pylist()
    assert corrected["first"] == 5
    assert {tied["first"], tied["second"]} == {2, 7} and tied["lead"] == pytest.approx(
        0
    )

    noisy_bits = np.flatnonzero(codewords[2] != codewords[7])[:5]
    margins = 4.0 * codewords[2]
    reliability = np.ones(codewords.shape)
    margins[noisy_bits] *= -1
    assert (
        LanguageIdentifier([], codewords, None, reliability)
        .decode(margins[None])[0]["first"]
        .as_py()
        == 7
    )
    reliability[:, noisy_bits] = 0.1
    assert (
        LanguageIdentifier([], codewords, None, reliability)
        .decode(margins[None])[0]["first"]
        .as_py()
        == 2
    )


def test_classifies_held_out_ambiguous_and_edge_case_texts(spark):
    training_rows = [
        (n, prose(n, 80, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(8)
    ]
    training_rows += [*[training_rows[0]] * 40, (1, None, "aa"), (2, "abc", None)]
    model = fit_language_identifier(documents(spark, training_rows))
    rows = [
        (100 + n, prose(50 + n, 30, alphabet).upper(), "aa")
        for n, alphabet in enumerate(ALPHABETS.values())
    ]
    rows += [
        (200, prose(60, 400_000, ALPHABETS["dd"])),
        (201, "12 + 34 ?"),
        (202, "ef"),
        *make_edge_case_rows(100),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert [by_id[100 + n].lang_pred for n in range(6)] == list(ALPHABETS)
    assert not any(by_id[100 + n].ambiguous for n in range(6))
    assert by_id[200].lang_pred == "dd"
    assert by_id[202].ambiguous and by_id[202].lang_pred in ("aa", "bb", "cc")
    undetermined = to_multiset(
        row[:3] for row in predictions if row.lang_pred not in ALPHABETS
    )
    assert undetermined == to_multiset(
        (doc_id, "und", 0) for doc_id in (1, 2, 3, 201, None)
    )
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )


@pytest.mark.parametrize(
    ("training", "expected"), [([], ("und", 0.0)), ([(1, "abc", "aa")], ("aa", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, training, expected):
    model = fit_language_identifier(documents(spark, training))
    assert (
        identify_languages(documents(spark, [(1, "xyz")]), model).first()[1:3]
        == expected
    )
    assert identify_languages(documents(spark, []), model).collect() == []
