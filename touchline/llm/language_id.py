"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a +1/-1 codeword. For each bit, a binary naive Bayes classifier over hashed byte n-grams
separates the positive languages from the negative ones. The predicted language is the one whose codeword is
nearest to the classifier margins, which tolerates a few bit errors. Decoding is loss-weighted: each bit's loss is
weighted by its measured reliability for each language (Escalera, Pujol and Radeva, 2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import ColumnOrName
from touchline.llm.arrays import unpack_at_each_byte, records
from touchline.llm.columns import sanitize_utf8
from touchline.llm.frames import (
    Batches,
    map_batches,
    sum_batch_vectors,
    split_batches_by_bytes,
    make_text_udf,
)
from touchline.llm.words import SPACE, TokenizedTexts

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
# 2**32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_GATHERED_WEIGHTS = 1 << 20
MAX_LANGUAGES = 256
# Overlapping n-grams are correlated, so this many count as one independent observation.
NGRAMS_PER_OBSERVATION = 12


def build_codewords(n_languages: int) -> np.ndarray:
    """Return one +1/-1 codeword per language: Hadamard matrix rows, which differ pairwise in about half their bits."""
    if n_languages <= 4:
        # Up to four languages have few enough binary splits to use an exhaustive code.
        return 1 - 2 * (
            np.arange(1, 2 ** max(n_languages - 1, 0))
            >> np.arange(n_languages)[:, None]
            & 1
        )
    columns = np.arange(1, 1 << (n_languages - 1).bit_length())
    return 1 - 2 * (
        np.bitwise_count(np.arange(n_languages)[:, None] & columns) & 1
    ).astype(np.int64)


def _extract_ngram_features(
    texts: pa.Array, feature_bits: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the hashed n-gram at each byte of the tokenized texts (one array per size) and the text offsets."""
    words = TokenizedTexts.folded(texts)
    padding = max(NGRAM_SIZES) - 1
    offsets = words.starts[words.bounds]
    # Pad each text with leading spaces so n-grams that cross a boundary do not depend on the next text.
    data = np.insert(words.data, np.repeat(offsets, padding), SPACE)
    windows = np.array(unpack_at_each_byte(data, "<u4")[:-padding])
    features = (
        (windows & (1 << 8 * size) - 1) * HASH_MULTIPLIER >> 32 - feature_bits
        for size in NGRAM_SIZES
    )
    return features, offsets + padding * np.arange(len(offsets))


def _language_index(languages: list[str]) -> Column:
    return (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    ).alias("language")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: the ``code`` for ``languages``, with per-bit feature ``weights`` and language ``reliability``."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds that each code bit is positive for each text."""
        features_by_size, offsets = _extract_ngram_features(
            texts, len(self.weights).bit_length() - 1
        )
        margins = np.zeros((len(texts), self.code.shape[1]))
        chunk_size = MAX_GATHERED_WEIGHTS // max(1, self.code.shape[1])
        for features in features_by_size:
            for start in range(0, len(features), chunk_size):
                rows = np.flatnonzero(
                    (offsets[1:] > start) & (offsets[:-1] < start + chunk_size)
                )
                weights = self.weights.take(
                    features[start : start + chunk_size], axis=0
                )
                margins[rows] += np.add.reduceat(
                    weights, np.maximum(offsets[rows] - start, 0)
                )
        return margins / NGRAMS_PER_OBSERVATION

    def decode(self, margins: np.ndarray) -> pa.Array:
        """Return each row's top two language indices, the top probability, and its gap to the runner-up."""
        pos_weights = self.reliability * (self.code > 0)
        neg_weights = self.reliability * (self.code < 0)
        losses = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        top_two = np.argsort(losses, axis=1, kind="stable")[:, :2]
        probs = np.exp(losses.min(axis=1, keepdims=True) - losses)
        probs = np.take_along_axis(
            probs / probs.sum(axis=1, keepdims=True), top_two, axis=1
        )
        gap = probs[:, 0] - probs[:, 1:].sum(axis=1)
        return records(
            first=top_two[:, 0], second=top_two[:, -1], score=probs[:, 0], lead=gap
        )

    def identify(self, text: ColumnOrName = "text", min_gap: float = 0.5) -> Column:
        """Predict the language as a struct of ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous``.

        A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_gap``. If the text is null
        or has no letters, or the model has no languages, the result is ``und``, ambiguous, with a score of 0.
        """
        schema = "struct<lang_pred string, score double, runner_up string, ambiguous boolean>"
        undetermined = F.struct(
            F.lit(UNDETERMINED), F.lit(0.0), F.lit(None), F.lit(True)
        ).cast(schema)
        if not self.languages:
            return undetermined
        decoded_schema = "struct<first long, second long, score double, lead double>"
        decoded = make_text_udf(
            lambda texts: self.decode(self.margins(texts)), decoded_schema
        )(sanitize_utf8(text))
        first, second = (
            F.get(F.lit(self.languages), decoded[field].cast("int"))
            for field in ("first", "second")
        )
        prediction = F.struct(
            first, decoded["score"], F.nullif(second, first), decoded["lead"] < min_gap
        ).cast(schema)
        return F.when(sanitize_utf8(text).rlike(r"\p{L}"), prediction).otherwise(
            undetermined
        )


def _count_ngrams(
    examples: DataFrame, n_languages: int, feature_bits: int
) -> np.ndarray:
    """Count the occurrences of each hashed n-gram feature per language."""

    def count_features(batches: Batches) -> Batches:
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            for language_id in np.unique(language_ids):
                parts = split_batches_by_bytes(
                    [batch.filter(language_ids == language_id)]
                )
                ngrams = (
                    features
                    for part in parts
                    for features in _extract_ngram_features(part["text"], feature_bits)[
                        0
                    ]
                )
                counts = sum(
                    np.bincount(features, minlength=1 << feature_bits)
                    for features in ngrams
                )
                feature_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "cell": feature_ids * n_languages + language_id,
                        "count": counts[feature_ids],
                    }
                )

    sums = (
        map_batches(examples, count_features, "cell long, count long")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    return np.bincount(
        sums[0].to_numpy(), sums[1].to_numpy(), n_languages << feature_bits
    ).reshape(-1, n_languages)


def fit_language_identifier(
    documents: DataFrame, feature_bits: int = 17
) -> LanguageIdentifier:
    """Fit a model in two passes over the full ``text`` of every document with a non-null ``lang``.

    Languages are weighted equally regardless of text volume. Up to `MAX_LANGUAGES` are supported, and the model has
    ``2 ** feature_bits`` weights per code bit.
    """
    labelled = documents.select(F.col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    code = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageIdentifier(
            languages, code, np.zeros((2, 0), np.float32), np.zeros(code.shape)
        )

    examples = labelled.select(
        _language_index(languages), sanitize_utf8().alias("text")
    )
    counts = _count_ngrams(examples, len(languages), feature_bits)
    frequencies = counts / counts.sum(axis=0)
    # Smooth all languages equally so unseen n-grams do not favour the language with the least training text.
    frequencies += 0.01 * frequencies.mean(axis=1, keepdims=True) + 0.1 / np.median(
        counts.sum(axis=0)
    )
    pos_probs, neg_probs = (
        frequencies @ (mask / mask.sum(axis=0)) for mask in (code > 0, code < 0)
    )
    model = LanguageIdentifier(
        languages,
        code,
        np.log(pos_probs / neg_probs).astype(np.float32),
        np.ones(code.shape),
    )

    def count_bit_outcomes(batch: pa.RecordBatch) -> np.ndarray:
        outcomes = np.zeros((*code.shape, 2))
        for part in split_batches_by_bytes([batch]):
            language_ids = part["language"].to_numpy()
            is_correct = model.margins(part["text"]) * code[language_ids] > 0
            np.add.at(
                outcomes, language_ids, np.stack([is_correct, ~is_correct], axis=2)
            )
        return outcomes.ravel()

    outcomes = (
        np.rint(sum_batch_vectors(examples, count_bit_outcomes, 2 * code.size)).reshape(
            *code.shape, 2
        )
        + 1
    )
    accuracy = outcomes[..., 0] / outcomes.sum(axis=2)
    return replace(model, reliability=accuracy / accuracy.sum(axis=1, keepdims=True))


def identify_languages(documents: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Return one row per document with ``doc_id`` and the fields of `LanguageIdentifier.identify`."""
    return documents.select("doc_id", model.identify().alias("language")).select(
        "doc_id", "language.*"
    )
