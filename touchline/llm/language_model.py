"""Text scoring with a hidden Markov language model trained by Baum-Welch on the full corpus.

A text's *tokens* are its ASCII-lowercased words followed by one end token. The hidden states emit *symbols*.
Frequent tokens get a dedicated symbol; the rest are hashed into buckets by suffix and share their bucket's symbol in
proportion to their smoothed counts. This keeps the model sent to tasks at a fixed size, while the vocabulary remains
a DataFrame and every word in it still has its own probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    to_binary_array,
    byte_lengths,
    chunks,
    flatten_bytes,
    to_list_array,
    row_indices_at,
    records,
    row_sums,
)
from touchline.llm.columns import text_or_empty
from touchline.llm.frames import Batches, map_batches, sum_batch_vectors, make_text_udf
from touchline.llm.hidden_markov import HiddenMarkovModel
from touchline.llm.words import TokenizedTexts
from touchline.operators.tasks import mix64
from touchline.storage.scratch import materialize

ENDINGS, ENDING_BYTES = 1024, 3
MAX_BROADCAST_TOKEN_BYTES = 64
LOOKUP_CHUNK_BYTES = 1 << 22
TRAINING_CHUNK_TOKENS = 1 << 20
TOKEN_STATS_SCHEMA = "struct<n_tokens long, n_known long, log_counts double, log_rest double, rare array<binary>>"


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words and append a zero-length end token."""
    words = TokenizedTexts.between_spaces(texts)
    starts = np.insert(words.starts, words.bounds[1:], words.starts[words.bounds[1:]])
    return TokenizedTexts(
        words.data, starts, words.bounds + np.arange(len(words.bounds))
    )


def _suffix_buckets(tokens: pa.Array) -> np.ndarray:
    """Assign each token to a bucket by hashing its trailing bytes."""
    data, offsets = flatten_bytes(tokens)
    suffixes = np.zeros(len(tokens), np.uint64)
    for from_end in range(2, ENDING_BYTES + 2):
        long_enough = np.diff(offsets) >= from_end
        suffixes[long_enough] |= (
            data[offsets[1:][long_enough] - from_end].astype(np.uint64) << 8 * from_end
        )
    return (mix64(suffixes) % ENDINGS).astype(np.int32)


def _count_tokens(batches: Batches) -> Batches:
    for batch in batches:
        row_slices = chunks(byte_lengths(batch["text"]), LOOKUP_CHUNK_BYTES)
        all_tokens = pa.chunked_array(
            _tokenize(batch["text"][rows]).spellings() for rows in row_slices
        )
        tokens, counts = all_tokens.value_counts().flatten()
        yield pa.record_batch(
            {"token": tokens, "ending": _suffix_buckets(tokens), "count": counts}
        )


@dataclass(frozen=True)
class Alphabet:
    """The frequent ``tokens`` with their ``counts``, most frequent first, and each symbol's total smoothed count.

    Suffix buckets take the lowest symbol IDs. Each bucket reserves probability mass for one out-of-vocabulary word.
    """

    tokens: pa.Array
    counts: np.ndarray
    masses: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol ID and count. The count is 0 for tokens outside the frequent set."""
        indices = (
            pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        )
        symbols = indices + ENDINGS
        is_bucketed = symbols >= len(self.masses)
        symbols[is_bucketed] = _suffix_buckets(tokens.filter(is_bucketed))
        return symbols.astype(np.uint16), np.append(self.counts, 0)[indices]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary sequence of uint16 symbol IDs."""
        tokens = _tokenize(texts)
        return to_binary_array(self.look_up(tokens.spellings())[0], tokens.bounds)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_tokens`` holds the counts of all training tokens that are not in the alphabet."""

    chain: HiddenMarkovModel
    alphabet: Alphabet
    rare_tokens: DataFrame
    train_tokens: int
    distinct_tokens: int
    smoothing: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two scores for each document.

        ``score`` is the text's exact log10 probability under the model, and ``base_score`` is its log10 probability
        under a smoothed unigram baseline. A text without words consists of just the end token.
        """
        hmm = self.chain
        alphabet = self.alphabet
        smoothing = self.smoothing

        def compute_stats(texts: pa.Array) -> pa.Array:
            tokens = _tokenize(texts)
            symbols, counts = alphabet.look_up(tokens.spellings())
            rare = np.flatnonzero(counts == 0)
            log_masses = row_sums(np.log10(alphabet.masses)[symbols], tokens.bounds)
            return records(
                n_tokens=np.diff(tokens.bounds),
                n_known=row_sums(counts > 0, tokens.bounds),
                log_counts=row_sums(np.log10(counts + smoothing), tokens.bounds),
                log_rest=hmm.log_likelihoods(symbols, tokens.bounds) - log_masses,
                rare=to_list_array(
                    tokens.spellings().take(rare),
                    row_indices_at(tokens.bounds, rare),
                    len(texts),
                ),
            )

        stats = make_text_udf(compute_stats, TOKEN_STATS_SCHEMA, LOOKUP_CHUNK_BYTES)(
            text_or_empty()
        ).alias("reading")
        row_id = F.monotonically_increasing_id().alias("row")
        doc_stats = materialize(
            documents.select("doc_id", stats).select(row_id, "doc_id", "reading.*")
        )
        # The UDF treats all rare tokens as out-of-vocabulary. Add back the counts of those seen in training.
        known_rare = doc_stats.select("row", F.explode("rare").alias("token")).join(
            self.rare_tokens, "token"
        )
        corrections = known_rare.groupBy("row").agg(
            F.count("*").alias("n_seen"),
            F.sum(F.log10(1 + F.col("count") / smoothing)).alias("gain"),
        )
        log_counts = F.col("log_counts") + F.zeroifnull("gain")
        log_total = float(
            np.log10(self.train_tokens + smoothing * (self.distinct_tokens + 1))
        )
        return doc_stats.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("n_seen")).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_rest")).alias("score"),
        )


def _frequency_band() -> Column:
    """Bin a token's count into a log-scale band in [1, 512), or 0 if the token is too long to broadcast."""
    return F.when(
        F.length("token") <= MAX_BROADCAST_TOKEN_BYTES, F.floor(8 * F.log2("count")) + 1
    ).otherwise(0)


def _build_alphabet(
    vocabulary: DataFrame, smoothing: float, own_symbols: int, held_tokens: int
) -> tuple[Alphabet, int]:
    """Return the alphabet and its lowest `_frequency_band`. Selecting whole bands avoids sorting the vocabulary."""
    band_stats = (
        vocabulary.groupBy(_frequency_band().alias("band"), "ending")
        .agg(F.count("*"), F.sum("count"))
        .toArrow()
    )
    bands, buckets, n_distinct, counts = (
        column.to_numpy() for column in band_stats.columns
    )
    n_at_or_above = np.cumsum(np.bincount(bands, n_distinct, 512)[::-1])[::-1]
    # A token needs at least four occurrences for its per-state emission estimates to be informative.
    min_symbol_band = max(17, np.argmax(n_at_or_above <= own_symbols))
    min_broadcast_band = int(
        np.clip(np.argmax(n_at_or_above <= held_tokens), 1, min_symbol_band)
    )

    frequent = (
        vocabulary.filter(_frequency_band() >= min_broadcast_band)
        .select("token", "count")
        .toArrow()
    )
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    is_bucketed = bands < min_symbol_band
    bucket_masses = np.bincount(
        buckets[is_bucketed], (counts + smoothing * n_distinct)[is_bucketed], ENDINGS
    )
    masses = (
        np.concatenate(
            [
                bucket_masses,
                frequent["count"].to_numpy()[: int(n_at_or_above[min_symbol_band])],
            ]
        )
        + smoothing
    )
    return (
        Alphabet(
            frequent["token"].combine_chunks(), frequent["count"].to_numpy(), masses
        ),
        min_broadcast_band,
    )


def _run_baum_welch_step(
    sequences: DataFrame, hmm: HiddenMarkovModel
) -> HiddenMarkovModel:
    def run_e_step(batch: pa.RecordBatch) -> np.ndarray:
        # Group sequences of similar length, since a chunk takes as many steps as its longest sequence.
        by_length = batch["symbols"].take(
            np.argsort(byte_lengths(batch["symbols"]), kind="stable")
        )
        parts = (
            flatten_bytes(by_length[rows])
            for rows in chunks(byte_lengths(by_length), 2 * TRAINING_CHUNK_TOKENS)
        )
        return sum(
            hmm.expected_counts(data.view(np.uint16), offsets // 2)
            for data, offsets in parts
        )

    return HiddenMarkovModel.from_counts(
        sum_batch_vectors(sequences, run_e_step, hmm.size), len(hmm.initial)
    )


def fit_language_model(
    documents: DataFrame,
    states: int = 8,
    passes: int = 5,
    smoothing: float = 0.1,
    own_symbols: int = 30_000,
    held_tokens: int = 400_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on every token of every document, including duplicate rows.

    At most ``own_symbols`` tokens get a dedicated symbol. The counts of up to ``held_tokens`` tokens are broadcast to
    tasks, which keeps frequent tokens out of the vocabulary join and does not affect scores. If there are no
    documents, every token is out-of-vocabulary.
    """
    if states < 1 or smoothing <= 0 or not 0 <= own_symbols < 2**16 - ENDINGS:
        raise ValueError(
            f"states and smoothing must be positive, and own_symbols below {2**16 - ENDINGS}"
        )
    texts = documents.select(text_or_empty().alias("text"))
    counts = map_batches(texts, _count_tokens, "token binary, ending int, count long")
    vocabulary = materialize(
        counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )
    distinct_tokens, train_tokens = vocabulary.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    alphabet, min_broadcast_band = _build_alphabet(
        vocabulary, smoothing, own_symbols, held_tokens
    )

    symbols = make_text_udf(alphabet.encode, "binary", LOOKUP_CHUNK_BYTES)("text")
    sequences = materialize(texts.select(symbols.alias("symbols")))
    hmm = HiddenMarkovModel.at_random(alphabet.masses, states, seed)
    for _ in range(passes):
        hmm = _run_baum_welch_step(sequences, hmm)
    rare_tokens = vocabulary.filter(_frequency_band() < min_broadcast_band).select(
        "token", "count"
    )
    return LanguageModel(
        hmm, alphabet, rare_tokens, train_tokens, distinct_tokens, smoothing
    )
