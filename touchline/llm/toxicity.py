"""Toxic passage detection using maximal scoring segments.

Each word is scored by its log-odds of appearing in a toxic versus a clean document, under Dirichlet priors. An
uninformative word, such as a rare inflection, falls back to the score of its stem. Background words score slightly
below zero, so a segment only scores highly where informative words cluster. One scan finds all maximal segments
(Ruzzo and Tompa, 1999). In clean text of ``n`` words, the number of segments above a score ``s`` is Poisson with mean
``K n exp(-lambda s)``, so the top score follows a Gumbel distribution (Karlin and Altschul, 1990). This gives every
passage a p-value adjusted for document length, and the p-values are combined into the document's score.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import sum_or_zero
from touchline.llm.arrays import (
    changes,
    to_list_array,
    element_row_indices,
    row_indices_at,
    records,
)
from touchline.llm.columns import evaluate_once, sanitize_utf8
from touchline.llm.frames import (
    Batches,
    broadcast_if_small,
    map_batches,
    split_batches_by_bytes,
    make_text_udf,
)
from touchline.llm.words import TokenizedTexts
from touchline.operators.tasks import SPLITMIX_GAMMA, mix64
from touchline.storage.scratch import materialize, new_scratch_path, scratch_scope

# Minimum absolute log-odds and likelihood-ratio statistic for a word to be informative and get its own score.
LEAST_LOG_ODDS, LEAST_STATISTIC = 1.0, 12.0
STEM_BYTES = (7, 5)
FAMILY_SHINGLE_WORDS = 5
COUNTING_CHUNK_BYTES = 1 << 23
# Score variants per word: leaving out one clean document that contains it, leaving out one toxic one, and using all.
WITHOUT_CLEAN, WITHOUT_TOXIC, FROM_ALL = range(3)
SCORE_COLUMNS = ("without_clean", "without_toxic", "from_all")
SCAN_SCHEMA = (
    "struct<n_words long, segments array<struct<start long, stop long, score double>>>"
)


def find_maximal_segments(
    sums_before: list[float], sums_after: list[float]
) -> list[tuple[int, int]]:
    """Return the first and last index of each maximal segment, given the cumulative sums around each positive score.

    Each segment points to the nearest earlier one with a lower starting sum, which keeps the scan linear in time.
    """
    segments = []
    for last in range(len(sums_before)):
        first, predecessor = last, len(segments) - 1
        while True:
            while (
                predecessor >= 0
                and sums_before[segments[predecessor][0]] >= sums_before[first]
            ):
                predecessor = segments[predecessor][2]
            if (
                predecessor < 0
                or sums_after[segments[predecessor][1]] >= sums_after[last]
            ):
                break
            merge_from = predecessor
            first, _, predecessor = segments[merge_from]
            del segments[merge_from:]
        segments.append((first, last, predecessor))
    return [(first, last) for first, last, _ in segments]


def _hash_words_and_stems(words: TokenizedTexts) -> list[np.ndarray]:
    """Return the word hashes and stem hashes, ordered from most to least specific."""
    return [words.hashes(), *map(words.stems, STEM_BYTES)]


def _distinct_term_hashes(texts: pa.Array) -> pa.Array:
    """Return the list of distinct word and stem hashes for each text."""
    words = TokenizedTexts.folded(texts)
    term_hashes = _hash_words_and_stems(words)
    pairs = np.stack(
        [
            np.concatenate(term_hashes).view(np.int64),
            np.tile(element_row_indices(words.bounds), len(term_hashes)),
        ]
    )
    hashes, rows = pairs[:, np.lexsort(pairs)]
    distinct_mask = changes(rows, hashes)
    return to_list_array(
        pa.array(hashes[distinct_mask]), rows[distinct_mask], len(texts)
    )


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of informative words and stems, their three score variants, and a background score for the rest."""

    hashes: np.ndarray
    scores: np.ndarray
    background: float

    @classmethod
    def empty(cls, background: float) -> Self:
        """Create a lexicon with no entries, so every word gets the background score."""
        return cls(
            np.empty(0, np.uint64), np.empty((len(SCORE_COLUMNS), 0)), background
        )

    def extended(self, entries: pa.Table) -> Self:
        """Return a copy with added entries (``word`` and `SCORE_COLUMNS`). Null scores become the background score."""
        hashes = np.concatenate(
            [self.hashes, entries["word"].to_numpy().view(np.uint64)]
        )
        scores = np.nan_to_num(
            np.stack([entries[name].to_numpy() for name in SCORE_COLUMNS]),
            nan=self.background,
        )
        hashes, first_indices = np.unique(hashes, return_index=True)
        return replace(
            self,
            hashes=hashes,
            scores=np.hstack([self.scores, scores])[:, first_indices],
        )

    def scan_with(
        self, texts: pa.Array, variants: pa.Array, entries: pa.Array
    ) -> pa.Array:
        """Run `scan` after extending the lexicon with the entries supplied for each text."""
        return self.extended(pa.Table.from_struct_array(entries.flatten())).scan(
            texts, variants
        )

    def scan(self, texts: pa.Array, variants: pa.Array) -> pa.Array:
        """Return the word count and maximal segments of each text, using that text's score variant."""
        words = TokenizedTexts.folded(texts)
        scores = np.full(words.bounds[-1], self.background)
        for hashes in _hash_words_and_stems(words):
            positions = np.flatnonzero(
                np.isin(hashes >> 42, self.hashes >> 42, kind="table")
            )
            positions = positions[
                np.isin(hashes[positions], self.hashes)
                & (scores[positions] == self.background)
            ]
            variant = variants.to_numpy()[row_indices_at(words.bounds, positions)]
            scores[positions] = self.scores[
                variant, np.searchsorted(self.hashes, hashes[positions])
            ]
        positions = np.flatnonzero(scores != self.background)
        rows = row_indices_at(words.bounds, positions)
        scores = scores[positions]

        results = []
        for row, first, count in zip(
            *np.unique(rows, return_index=True, return_counts=True), strict=True
        ):
            row_scores, offsets = (
                scores[first : first + count],
                positions[first : first + count] - words.bounds[row],
            )
            sums = (
                np.cumsum(row_scores - self.background)
                + (offsets + 1) * self.background
            )
            before, after, offsets = (
                (sums - row_scores)[row_scores > 0].tolist(),
                sums[row_scores > 0].tolist(),
                offsets[row_scores > 0],
            )
            spans = find_maximal_segments(before, after)
            results += [
                (row, offsets[start], offsets[end] + 1, after[end] - before[start])
                for start, end in spans
            ]
        results = np.array(results).reshape(-1, 4).T
        rows, starts, stops = results[:3].astype(np.int64)
        segments = to_list_array(
            records(start=starts, stop=stops, score=results[3]), rows, len(texts)
        )
        return records(n_words=np.diff(words.bounds), segments=segments)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of its segment scores, and a logistic mapping from evidence to probability.

    Clean text has ``rate`` segments per word, with scores above `LEAST_LOG_ODDS` decaying exponentially at ``decay``.
    The ``lexicon`` is held in memory by each task. Informative words and stems that do not fit are stored in ``rare``.
    """

    lexicon: Lexicon
    significance: float
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = -np.inf
    slope: float = 0.0
    rare: DataFrame | None = None

    def assess(self, documents: DataFrame) -> DataFrame:
        """Return each ``document`` as a struct, along with its ``assessment``.

        The assessment is a struct of a ``score`` from 0 to 1 and the significant ``passages``, as word index ranges.
        """

        def build_assessment(scan: Column) -> Column:
            score = 1 / (1 + F.exp(-self.intercept - self.slope * self._evidence(scan)))
            passages = F.filter(
                self._passages(scan),
                lambda passage: passage["log_p"] <= np.log(self.significance),
            )
            return F.struct(score.alias("score"), passages.alias("passages"))

        scans = self.scans(documents, F.lit(FROM_ALL))
        return scans.select(
            "document",
            evaluate_once(F.col("scan"), build_assessment).alias("assessment"),
        )

    def scans(self, documents: DataFrame, variant: Column) -> DataFrame:
        """Return each ``document`` as a struct, along with its ``scan``. Rare entries are looked up with a join."""
        rows = documents.select(
            F.struct("*").alias("document"), variant.alias("variant")
        )
        text = sanitize_utf8("document.text")
        if self.rare is None:
            return rows.select(
                "document",
                make_text_udf(self.lexicon.scan, SCAN_SCHEMA)(text, "variant").alias(
                    "scan"
                ),
            )
        keyed = rows.withColumn("key", F.unhex(F.sha2(text, 256)))
        terms = keyed.select(
            "key",
            F.explode_outer(
                make_text_udf(_distinct_term_hashes, "array<long>")(text)
            ).alias("word"),
        )
        matched = terms.join(broadcast_if_small(self.rare), "word").distinct()
        entries = materialize(
            matched.groupBy("key").agg(
                F.collect_list(F.struct("word", *SCORE_COLUMNS)).alias("entries")
            )
        )
        scan = make_text_udf(self.lexicon.scan_with, SCAN_SCHEMA)(
            text, "variant", "entries"
        )
        return keyed.join(entries, "key", "left").select("document", scan.alias("scan"))

    def _passages(self, scan: Column) -> Column:
        """Add ``log_p`` to each segment: the log probability of a score this high in clean text of the same length."""

        def with_log_p(segment: Column) -> Column:
            log_expected = F.log(self.rate * scan["n_words"]) - self.decay * (
                segment["score"] - LEAST_LOG_ODDS
            )
            return segment.withField(
                "log_p", F.coalesce(F.log(-F.expm1(-F.exp(log_expected))), log_expected)
            )

        return F.transform(scan["segments"], with_log_p)

    def _evidence(self, scan: Column) -> Column:
        """Return log1p of the total surprisal of significant passages, falling back to the best segment, then to 0."""
        surprisals = F.transform(
            self._passages(scan), lambda passage: -passage["log_p"]
        )
        significant = F.filter(
            surprisals, lambda surprisal: surprisal >= -np.log(self.significance)
        )
        return F.log1p(
            F.greatest(
                F.aggregate(significant, F.lit(0.0), lambda acc, x: acc + x),
                F.array_max(surprisals),
            )
        )

    def calibrated(self, scans: DataFrame) -> Self:
        """Return a copy with the null distribution fitted to the clean scans and Platt scaling fitted to all scans."""
        scan = F.col("scan")
        excess = F.aggregate(
            scan["segments"],
            F.lit(0.0),
            lambda acc, x: acc + x["score"] - LEAST_LOG_ODDS,
        )
        totals = (
            sum_or_zero(value)
            for value in (scan["n_words"], F.size(scan["segments"]), excess)
        )
        word_count, segment_count, excess = (
            scans.filter(~F.col("toxic")).agg(*totals).first()
        )
        # A pseudocount of one segment keeps both finite and shrinks the decay towards 1, its value for true log-odds.
        model = replace(
            self,
            rate=(segment_count + 1) / (word_count + 1),
            decay=(segment_count + 1) / (excess + 1),
        )
        histogram = (
            scans.groupBy(F.round(model._evidence(scan), 2), "toxic").count().collect()
        )
        intercept, slope = _fit_platt_scaling(*np.array(sorted(histogram), float).T)
        return replace(model, intercept=intercept, slope=slope)


def _fit_platt_scaling(
    evidence: np.ndarray, toxic: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit the Platt scaling intercept and slope with damped Newton steps, using Laplace-smoothed labels."""
    targets = np.where(
        toxic, 1 - 1 / (counts @ toxic + 2), 1 / (counts @ (1 - toxic) + 2)
    )
    inputs = np.stack([np.ones_like(evidence), evidence])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = (1 + np.tanh(coefficients @ inputs / 2)) / 2
        hessian = inputs * (
            counts * probabilities * (1 - probabilities)
        ) @ inputs.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs @ (counts * (targets - probabilities)))
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients.tolist()


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, which its exact duplicates and most near-duplicates share."""
    words = TokenizedTexts.folded(texts)
    shingles = words.hashes()
    rows = element_row_indices(words.bounds)
    for _ in range(FAMILY_SHINGLE_WORDS - 1):
        shingles = mix64(shingles) + np.where(
            rows == np.append(rows[1:], -1), np.roll(shingles, -1), 0
        )
    is_complete = (
        np.arange(len(rows))
        <= np.maximum(words.bounds[1:] - FAMILY_SHINGLE_WORDS, words.bounds[:-1])[rows]
    )
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, rows[is_complete], shingles[is_complete].view(np.int64))
    return pa.array(min_hashes)


def _sum_word_weights(batches: Batches) -> Batches:
    """Sum the weights of the clean and the toxic documents containing each word. A stem sums over its words."""
    for batch in split_batches_by_bytes(batches, limit=COUNTING_CHUNK_BYTES):
        words = TokenizedTexts.folded(batch["text"])
        term_hashes, rows = _hash_words_and_stems(words), element_row_indices(
            words.bounds
        )
        _, first_indices = np.unique(
            term_hashes[0] + rows.view(np.uint64) * SPLITMIX_GAMMA, return_index=True
        )
        toxic, weights = (
            batch[name].to_numpy(zero_copy_only=False)[rows[first_indices]]
            for name in ("toxic", "weight")
        )
        for level, hashes in enumerate(term_hashes):
            distinct, term_ids = np.unique(
                hashes[first_indices].view(np.int64), return_inverse=True
            )
            sums = np.bincount(2 * term_ids + toxic, weights, 2 * len(distinct)).astype(
                float
            )
            columns = {"word": distinct, "whole": np.full(len(distinct), level == 0)}
            yield pa.record_batch(
                columns | {"clean": sums[0::2], "toxic": sums[1::2]}
            ).filter(distinct != 0)


def _word_log_odds(
    clean: Column, toxic: Column, toxic_share: float, prior: float
) -> Column:
    """Return a word's log-odds, or null if uninformative. The ``prior`` pseudocounts are split by class proportion."""
    counts = (F.greatest(clean, F.lit(0.0)), 1 - toxic_share), (
        F.greatest(toxic, F.lit(0.0)),
        toxic_share,
    )
    log_clean, log_toxic = (F.log(count / share + prior) for count, share in counts)
    total = counts[0][0] + counts[1][0]
    statistic = 2 * sum(
        F.zeroifnull(count * F.log(F.try_divide(count, total * share)))
        for count, share in counts
    )
    return F.when(
        (F.abs(log_toxic - log_clean) >= LEAST_LOG_ODDS)
        & (statistic >= LEAST_STATISTIC),
        log_toxic - log_clean,
    )


def _select_informative_words(
    examples: DataFrame, prior: float
) -> tuple[DataFrame, float] | None:
    """Return the informative words and stems with their counts and `SCORE_COLUMNS`, and the background score."""
    duplicate_groups = broadcast_if_small(
        examples.groupBy("family", "toxic").count().filter(F.col("count") > 1)
    )
    weight = (1 / F.coalesce("count", F.lit(1))).alias("weight")
    weighted = examples.join(duplicate_groups, ["family", "toxic"], "left").select(
        "text", "toxic", weight
    )
    sums = sum_or_zero("clean").alias("clean"), sum_or_zero("toxic").alias("toxic")
    counts = map_batches(
        weighted,
        _sum_word_weights,
        "word long, whole boolean, clean double, toxic double",
    )
    counts = materialize(counts.groupBy("word", "whole").agg(*sums))
    total_clean, total_toxic = counts.filter("whole").agg(*sums).first()
    if not (total_clean and total_toxic):
        return None

    clean, toxic = F.col("clean"), F.col("toxic")
    variants = {
        WITHOUT_CLEAN: (clean - 1, toxic),
        WITHOUT_TOXIC: (clean, toxic - 1),
        FROM_ALL: (clean, toxic),
    }
    toxic_share = total_toxic / (total_clean + total_toxic)
    scores = {
        SCORE_COLUMNS[variant]: _word_log_odds(*pair, toxic_share, prior)
        for variant, pair in variants.items()
    }
    informative = materialize(
        counts.withColumns(scores).dropna("all", subset=list(scores))
    )
    scored_clean, scored_toxic = (
        informative.filter(F.col("whole") & F.isnotnull(SCORE_COLUMNS[FROM_ALL]))
        .agg(*sums)
        .first()
    )
    background = min(
        -1e-3,
        np.log1p(-scored_toxic / (total_toxic + prior))
        - np.log1p(-scored_clean / (total_clean + prior)),
    )
    return informative, float(background)


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = broadcast_if_small(
        doc_labels.agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    labelled = (
        documents.select("doc_id", "text")
        .join(doc_labels, "doc_id")
        .select(sanitize_utf8().alias("text"), "toxic")
    )
    return materialize(
        labelled.withColumn("family", make_text_udf(_compute_minhash, "long")("text"))
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    prior: float = 4.0,
    significance: float = 0.01,
    max_words: int = 200_000,
) -> ToxicityModel:
    """Train a model on all documents whose ``doc_id`` has a non-null ``toxic`` value in ``labels``.

    Any nonzero label marks a document as toxic. A word counts once per document, and a group of near-duplicates counts
    as one document. The ``max_words`` most frequent informative words are held in task memory; the rest are looked up
    with a join, which does not affect scores. The model is calibrated on the training documents using leave-one-out
    scores. If either class has no words, every score is 0.
    """
    spark = documents.sparkSession
    path = new_scratch_path(spark, "lexicon")
    with scratch_scope(spark):
        examples = _build_training_examples(documents, labels)
        selection = _select_informative_words(examples, prior)
        if selection is None:
            return ToxicityModel(Lexicon.empty(-1.0), significance)
        informative, background = selection
        common = informative.orderBy(
            (F.col("clean") + F.col("toxic")).desc(), "word"
        ).limit(max_words)
        model = ToxicityModel(
            Lexicon.empty(background).extended(common.toArrow()), significance
        )
        if informative.count() > max_words:
            rare = informative.join(common.select("word"), "word", "left_anti").select(
                "word", *SCORE_COLUMNS
            )
            rare.write.parquet(path)
            model = replace(model, rare=spark.read.schema(rare.schema).parquet(path))
        scans = model.scans(
            examples, F.when(F.col("toxic"), WITHOUT_TOXIC).otherwise(WITHOUT_CLEAN)
        )
        return model.calibrated(materialize(scans.select("document.toxic", "scan")))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``passages`` for each document. A text with no words is scored as clean."""
    return model.assess(documents.select("doc_id", "text")).select(
        "document.doc_id", "assessment.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents whose toxicity score is below the threshold."""
    return (
        model.assess(documents)
        .filter(F.col("assessment.score") < threshold)
        .select("document.*")
    )
