import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_df, split
from touchline.llm.arrays import chunks, rebatch_by_group
from touchline.llm.frames import sum_batch_vectors
from touchline.llm.words import TokenizedTexts


def listed(tokenized: TokenizedTexts) -> list[list[str]]:
    tokens = [
        token.decode().removesuffix(" ") for token in tokenized.spellings().to_pylist()
    ]
    return [
        tokens[start:stop]
        for start, stop in zip(tokenized.bounds, tokenized.bounds[1:], strict=False)
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aB \n\x0b\x1c\u00a0É\x00", max_size=30), max_size=6)
)
def test_tokens_match_reference_split_without_hash_collisions(texts):
    tokenized = TokenizedTexts.between_spaces(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    assert listed(tokenized) == [split(text) for text in texts]
    tokens = [token.rstrip("\x00") for text in texts for token in split(text)]
    assert len(set(zip(tokens, tokenized.hashes(), strict=True))) == len(
        set(tokenized.hashes())
    )


def test_normalization_ignores_case_and_punctuation():
    texts = pa.array(["“Straße”, ÉTÉ—x2_y!", "STRASSE été\u00a0X2 y", "?!"])
    assert listed(TokenizedTexts.folded(texts)) == [
        ["strasse", "été", "x2", "y"]
    ] * 2 + [[]]


def test_chunks_cover_all_rows_and_split_after_oversized_row():
    assert list(chunks(np.array([4, 4, 4, 50, 1, 0]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(chunks(np.array([], int), 10)) == [slice(0, 0)]


def test_groups_are_never_split_across_batches():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3, 3])
    ]
    assert [batch["k"].to_pylist() for batch in rebatch_by_group(batches, ["k"])] == [
        [1],
        [2, 2, 2],
        [3, 3],
    ]


def test_vectors_are_summed_across_partitions(spark):
    df = make_df(spark, [(n,) for n in (0, 5000, 5000, 8999)], "n long")
    total = sum_batch_vectors(
        df, lambda batch: np.bincount(batch["n"].to_numpy(), minlength=9000), 9000
    )
    assert {i: total[i] for i in np.flatnonzero(total)} == {0: 1, 5000: 2, 8999: 1}
