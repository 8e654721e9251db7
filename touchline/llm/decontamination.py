"""Benchmark decontamination: fuzzy matching of benchmark items in documents with CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current word, then advances or stays based on a random bit that depends only on the step and that word. Walks over two
similar sequences diverge at an edit and soon realign, so a small edit distance maps to a small Hamming distance. The
words emitted at a few sampled steps form an LSH key. Every item-sized window of every document is looked up under
enough independent keys to reach a target recall, and each collision is verified by exact edit distance. Walks drift
apart over very long sequences, so a long item is indexed as equal-length segments, at least one of which must contain
no more than its proportional share of the edits.

Items with very few words, and items in scripts without spaces, are also searched for by exact substring matching.

Matching ignores case and punctuation. The benchmark index is shipped to the tasks, so no text is shuffled.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import sum_or_zero
from touchline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    changes,
    to_list_array,
    row_indices_at,
    concat_ranges,
    records,
)
from touchline.llm.columns import content_key, sanitize_utf8
from touchline.llm.frames import broadcast_if_small, make_text_udf
from touchline.llm.words import SPACE, TokenizedTexts
from touchline.operators.tasks import SPLITMIX_GAMMA
from touchline.storage.scratch import materialize

SAMPLED_STEPS = 3
MAX_PART_WORDS = 64
MAX_REPETITIONS = 4096
CALIBRATION_TRIALS = 400
CALIBRATION_WALKS = 32
WALK_BATCH_SIZE = 1 << 16
MERGING_STEPS = (3, 12, 40)
GRAM_WORDS, GRAM_TABLE_BITS = (2, 3), 23
LEAKS_SCHEMA = "array<struct<item long, item_words long, edits long, stop long>>"
# A match on an item with very few words is assumed not to be coincidental if its words total this many UTF-8 bytes.
MIN_ITEM_BYTES = 16
ANCHOR_BYTES, ANCHOR_TABLE_BITS = 16, 22
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CGKWalks:
    """Independent CGK walks over ``width``-word windows, each with per-step random coins and a sampled-step mask."""

    width: int
    coins: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(cls, width: int, num_walks: int, rng: np.random.Generator) -> Self:
        """Generate random walks, sampling one step per equal-sized stratum. A walk averages two steps per word."""
        num_steps = 2 * width
        coins = rng.integers(2**64, size=(num_steps, num_walks, 1), dtype=np.uint64) | 1
        fractions = (
            np.arange(SAMPLED_STEPS)[:, None] + rng.random((SAMPLED_STEPS, num_walks))
        ) / SAMPLED_STEPS
        sampled = np.zeros((num_steps, num_walks), bool)
        sampled[(fractions * num_steps).astype(int), np.arange(num_walks)] = True
        return cls(width, coins, sampled)

    @classmethod
    def for_recall(cls, width: int, num_edits: int, recall: float, seed: int) -> Self:
        """Return the fewest walks that reach ``recall`` on random windows, for each pattern of ``num_edits`` edits.

        Shifts from scattered edits of mixed types mostly cancel out. A contiguous deletion or insertion shifts a walk
        by its full length. The worst case is mid-window, where no neighbouring window aligns with most words either.
        """
        rng = np.random.default_rng([seed, width])
        originals, prefix, suffix, inserted = (
            rng.integers(1, 2**64, size=(CALIBRATION_TRIALS, length), dtype=np.uint64)
            for length in (width, num_edits, 2 * num_edits, num_edits)
        )
        scattered = [
            _apply_random_edits(words, width, num_edits, rng)
            for words in np.hstack([originals, suffix]).tolist()
        ]
        middle = (width - num_edits) // 2
        variants = (
            np.array(scattered, np.uint64),
            np.hstack(
                [
                    prefix,
                    originals[:, :middle],
                    originals[:, middle + num_edits :],
                    suffix,
                ]
            ),
            np.hstack([prefix, originals[:, :middle], inserted, originals[:, middle:]]),
        )
        walks = cls.draw(width, MAX_REPETITIONS, rng)
        required_walks = [walks._needed(originals, texts, recall) for texts in variants]
        if None in required_walks:
            raise ValueError(
                f"a recall of {recall} is out of reach for {num_edits} edits in {width} words"
            )
        return walks._some(0, max(required_walks))

    def _some(self, start: int, stop: int) -> Self:
        return replace(
            self,
            coins=self.coins[:, start:stop].copy(),
            sampled=self.sampled[:, start:stop].copy(),
        )

    def _needed(
        self, originals: np.ndarray, texts: np.ndarray, recall: float
    ) -> int | None:
        """Count the walks needed for ``recall`` of the originals to collide with a window of their text, or None."""
        num_trials = len(originals)
        shifts = np.arange(texts.shape[1] - self.width + 1)
        for first_walk in range(0, self.coins.shape[1], CALIBRATION_WALKS):
            walks = self._some(first_walk, first_walk + CALIBRATION_WALKS)
            rows = np.arange(len(texts))
            starts = np.add.outer(rows * texts.shape[1], shifts).ravel()
            target_keys = walks.keys(
                originals.ravel(), rows * self.width, (rows + 1) * self.width
            )
            window_keys = walks.keys(
                texts.ravel(), starts, starts + self.width
            ).reshape(*target_keys.shape, -1)
            missed = np.logical_and.accumulate(
                (window_keys != target_keys[..., None]).all(axis=2)
            )
            meets_recall = (num_trials - missed.sum(axis=1)) / num_trials >= recall
            if meets_recall.any():
                return first_walk + int(meets_recall.argmax()) + 1
            originals = originals[missed[-1]]
            texts = texts[missed[-1]]
        return None

    def keys(
        self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Hash the sampled steps of the embedding into an LSH key per walk and window. Windows are zero-padded.

        Walks over neighbouring windows stay identical once they reach the same position, so only one is advanced.
        """
        num_walks = self.coins.shape[1]
        walk_ids = np.repeat(np.arange(num_walks), len(starts))
        cursors = np.tile(starts, num_walks)
        cursor_ids = np.arange(len(cursors)).reshape(num_walks, len(starts))
        keys = np.tile(self.coins[0], (1, len(starts)))
        for step, (coins, sampled) in enumerate(
            zip(self.coins, self.sampled, strict=True)
        ):
            if step in MERGING_STEPS:
                is_distinct = changes(walk_ids, cursors)
                active = np.flatnonzero(is_distinct)
                walk_ids = walk_ids[active]
                cursors = cursors[active]
                cursor_ids = (np.cumsum(is_distinct) - 1)[cursor_ids]
            positions = cursors[cursor_ids[sampled]]
            keys[sampled] = keys[sampled] * SPLITMIX_GAMMA + words.take(
                positions, mode="clip"
            ) * (positions < stops)
            cursors += (
                words.take(cursors, mode="clip") * coins.take(walk_ids, mode="clip")
                >> 63
            ).view(np.int64)
        return keys


def _apply_random_edits(
    words: list[int], width: int, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions in place, and return the first ``width`` words."""
    for position, edit_type, word in rng.integers(
        [width, 3, 2**62], size=(num_edits, 3)
    ).tolist():
        words[position : position + 1] = ([word], [word, words[position]], [])[
            edit_type
        ]
    return words[:width]


def find_closest_substring(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and the first best match's end.

    Uses Myers' bit-parallel algorithm (1999), which stores one column of the distance matrix as two bit vectors:
    the positive and negative vertical deltas.
    """
    match_masks = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    column_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    v_pos = column_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for stop, word in enumerate(text, 1):
        match_or_neg = match_masks.get(word, 0) | v_neg
        diag_zero = ((match_or_neg & v_pos) + v_pos) ^ v_pos | match_or_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_bit & 1) - (h_neg >> last_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & column_mask
        v_neg = h_pos << 1 & diag_zero & column_mask
        if distance < best[0]:
            best = distance, stop
    return best


def _ngram_buckets(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash bucket of the n-gram starting at each word."""
    hashes = reduce(
        lambda acc, shift: acc * SPLITMIX_GAMMA + np.roll(words, -shift),
        range(1, ngram_size),
        words,
    )
    return (hashes >> 64 - GRAM_TABLE_BITS).view(np.int64)


@dataclass(frozen=True)
class LengthBucketIndex:
    """LSH index of the item segments that are at least as long as the walk width and less than 25% longer."""

    walks: CGKWalks
    most_edits: int
    keys: np.ndarray
    parts: np.ndarray

    def collisions(
        self, words: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the distinct (segment, window) pairs that share a key, encoded as ``segment * len(words) + start``."""
        batch_size = max(1, WALK_BATCH_SIZE // self.walks.coins.shape[1])
        for i in range(0, len(starts), batch_size):
            batch_starts = starts[i : i + batch_size]
            stops = np.minimum(
                batch_starts + self.walks.width,
                offsets[row_indices_at(offsets, batch_starts) + 1],
            )
            keys = self.walks.keys(words, batch_starts, stops).ravel()
            is_new_key = changes(keys)
            is_indexed = (
                self.keys.take(
                    np.searchsorted(self.keys, keys[is_new_key]), mode="clip"
                )
                == keys[is_new_key]
            )
            hits = np.flatnonzero(is_indexed[np.cumsum(is_new_key) - 1])
            low, high = (
                np.searchsorted(self.keys, keys[hits], side)
                for side in ("left", "right")
            )
            window_starts = np.repeat(
                batch_starts[hits % len(batch_starts)], high - low
            )
            yield np.unique(
                self.parts[concat_ranges(low, high - low)] * len(words) + window_starts
            )

    def within_reach(self, hits: np.ndarray, n: int) -> np.ndarray:
        """Flag windows with enough n-gram ``hits`` to match a segment. Each edit changes at most ``n`` n-grams."""
        num_ngrams = max(0, self.walks.width - n + 1)
        prefix_sums = lengths_to_offsets(np.pad(hits, (0, num_ngrams)))
        return (
            prefix_sums[num_ngrams:][: len(hits)] - prefix_sums[: len(hits)]
            >= num_ngrams - n * self.most_edits
        )


def _anchor_buckets(data: np.ndarray, anchor_size: int) -> np.ndarray:
    """Return the hash bucket of each sliding window of ``anchor_size`` bytes."""
    hashes = np.zeros(max(0, len(data) - anchor_size + 1), np.uint64)
    for shift in range(anchor_size):
        hashes += data[shift : shift + len(hashes)]
        hashes *= SPLITMIX_GAMMA
    return (hashes >> 64 - ANCHOR_TABLE_BITS).view(np.int64)


@dataclass(frozen=True)
class PhraseMatcher:
    """Exact substring matcher. A match may start or end mid-word only where the item uses a script without spaces.

    ``known`` flags the hash buckets of the items' first ``anchor`` bytes; ``sizes`` maps each bucket to item lengths.
    ``items`` maps each phrase to its items, with flags for whether they may start and end mid-word.
    """

    anchor: int
    known: np.ndarray
    sizes: dict[int, set[int]]
    items: dict[bytes, list[tuple[int, bool, bool]]]

    @classmethod
    def of(
        cls, tokens: TokenizedTexts, is_searchable: np.ndarray, is_short: np.ndarray
    ) -> Self | None:
        """Build a matcher for searchable items that are short or may match mid-word. Return None if there are none."""
        offsets = tokens.starts[tokens.bounds]
        texts = to_binary_array(tokens.data, offsets).cast(pa.string())
        unspaced_start, unspaced_end = (
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in (
                rf"^\pN*{UNSPACED_SCRIPT_PATTERN}",
                rf"{UNSPACED_SCRIPT_PATTERN}\pN* $",
            )
        )
        selected = np.flatnonzero(
            is_searchable & (is_short | unspaced_start | unspaced_end)
        )
        if not len(selected):
            return None
        anchor_size = min(ANCHOR_BYTES, int(np.diff(offsets)[selected].min()) - 1)
        is_occupied = np.zeros(1 << ANCHOR_TABLE_BITS, bool)
        sizes = {}
        items = {}
        for item, bucket in zip(
            selected.tolist(),
            _anchor_buckets(tokens.data, anchor_size)[offsets[selected]].tolist(),
            strict=True,
        ):
            phrase = tokens.data[offsets[item] : offsets[item + 1] - 1].tobytes()
            is_occupied[bucket] = True
            sizes.setdefault(bucket, set()).add(len(phrase))
            items.setdefault(phrase, []).append(
                (item, bool(unspaced_start[item]), bool(unspaced_end[item]))
            )
        return cls(anchor_size, is_occupied, sizes, items)

    def occurrences(self, tokens: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield the row index, item index and exclusive end position of each match, in words from the text's start."""
        data = tokens.data.tobytes()
        buckets = _anchor_buckets(tokens.data, self.anchor)
        starts = np.flatnonzero(self.known[buckets])
        offsets = tokens.starts[tokens.bounds]
        for start, row in zip(
            starts.tolist(), row_indices_at(offsets, starts).tolist(), strict=True
        ):
            for stop in (
                start + size
                for size in self.sizes[buckets[start]]
                if start + size < offsets[row + 1]
            ):
                for item, unspaced_start, unspaced_end in self.items.get(
                    data[start:stop], ()
                ):
                    if (unspaced_start or start == 0 or data[start - 1] == SPACE) and (
                        unspaced_end or data[stop] == SPACE
                    ):
                        yield row, item, np.searchsorted(
                            tokens.starts, stop
                        ) - tokens.bounds[row]


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index of benchmark items: hashed ``words``, item offsets (``bounds``), edit thresholds and LSH tables.

    A segment is identified by the position of its first word. Each entry of ``grams`` is a bitmask of the length
    buckets that contain an n-gram with that hash. ``skipped`` counts the items that are too short to search for.
    """

    words: np.ndarray
    bounds: np.ndarray
    allowed_edits: np.ndarray
    classes: list[LengthBucketIndex]
    grams: np.ndarray
    phrases: PhraseMatcher | None
    skipped: int

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        edit_rate: float,
        recall: float,
        least_words: int,
        seed: int,
        min_bytes: int = MIN_ITEM_BYTES,
    ) -> Self:
        """Index the texts that have at least ``least_words`` words or ``min_bytes`` bytes, excluding separators."""
        tokens = TokenizedTexts.folded(texts)
        words = tokens.hashes()
        offsets = tokens.bounds
        lengths = np.diff(tokens.bounds)
        segment_counts = np.where(
            lengths >= least_words, -(-lengths // MAX_PART_WORDS), 0
        )
        segment_sizes = np.repeat(lengths, segment_counts) // np.repeat(
            segment_counts, segment_counts
        )
        segment_starts = (
            np.repeat(offsets[:-1], segment_counts)
            + concat_ranges(0, segment_counts) * segment_sizes
        )
        spans = 1 << np.maximum(np.frexp(segment_sizes)[1] - 3, 0)
        widths = segment_sizes - segment_sizes % spans

        length_buckets = []
        ngram_table = np.zeros(1 << GRAM_TABLE_BITS, np.uint8)
        ngram_hashes = [_ngram_buckets(words, n) for n in GRAM_WORDS]
        for bucket_id, width in enumerate(np.unique(widths).tolist()):
            starts = segment_starts[widths == width]
            max_edits = int(edit_rate * (width + spans[widths == width][0]))
            walks = CGKWalks.for_recall(width, max_edits, recall, seed)
            keys = walks.keys(words, starts, starts + width).ravel()
            order = np.argsort(keys)
            length_buckets.append(
                LengthBucketIndex(
                    walks, max_edits, keys[order], np.resize(starts, len(keys))[order]
                )
            )
            for hashes in ngram_hashes:
                ngram_table[
                    hashes[concat_ranges(starts, segment_sizes[widths == width])]
                ] |= (1 << bucket_id % 8)

        is_searchable = (segment_counts > 0) | (
            np.diff(tokens.starts[offsets]) - lengths >= min_bytes
        )
        matcher = PhraseMatcher.of(tokens, is_searchable, segment_counts == 0)
        return cls(
            words,
            offsets,
            (edit_rate * lengths).astype(int),
            length_buckets,
            ngram_table,
            matcher,
            int((~is_searchable).sum()),
        )

    def search(self, texts: pa.Array, names: pa.Array) -> pa.Array:
        """Return a list per text with the closest match of each item found, identified by its entry in ``names``."""
        tokens = TokenizedTexts.folded(texts)
        words, offsets = tokens.hashes(), tokens.bounds
        leaks = {}
        for row, item, start, stop in self._stretches(words, offsets).T.tolist():
            item_words = self.words[self.bounds[item] : self.bounds[item + 1]]
            edits, end = find_closest_substring(
                item_words.tolist(), words[start:stop].tolist()
            )
            if edits < leaks.get((row, item), [self.allowed_edits[item] + 1])[0]:
                leaks[row, item] = edits, start + end - offsets[row]
        for row, item, stop in self.phrases.occurrences(tokens) if self.phrases else ():
            leaks[row, item] = min(leaks.get((row, item), (0, stop)), (0, stop))
        matches = np.array([(*key, *leaks[key]) for key in sorted(leaks)], np.int64)
        rows, items, edits, stops = matches.reshape(-1, 4).T
        leak_structs = records(
            item=names.take(items),
            item_words=np.diff(self.bounds)[items],
            edits=edits,
            stop=stops,
        )
        return to_list_array(leak_structs, rows, len(texts))

    def _collisions(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return colliding segments and windows. An n-gram prefilter skips windows that cannot pass verification."""
        ngram_bitmasks = {n: self.grams[_ngram_buckets(words, n)] for n in GRAM_WORDS}
        candidates = [np.empty(0, np.int64)]
        for bucket_id, length_bucket in enumerate(self.classes):
            masks = [
                length_bucket.within_reach(bits >> bucket_id % 8 & 1, n)
                for n, bits in ngram_bitmasks.items()
            ]
            candidates.extend(
                length_bucket.collisions(
                    words, offsets, np.flatnonzero(np.logical_and.reduce(masks))
                )
            )
        return np.divmod(np.concatenate(candidates), max(1, len(words)))

    def _stretches(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the row, item, start and end of each candidate span to verify, merging overlapping collisions."""
        segment_starts, window_starts = self._collisions(words, offsets)
        items = row_indices_at(self.bounds, segment_starts)
        candidates = np.stack(
            [
                row_indices_at(offsets, window_starts),
                items,
                window_starts - (segment_starts - self.bounds[items]),
            ]
        )
        rows, items, starts = candidates[:, np.lexsort(candidates[::-1])]
        lengths = np.diff(self.bounds)[items]
        padding = 2 * self.allowed_edits[items]
        is_new_span = changes(rows, items) | (starts - np.roll(starts, 1) > lengths)
        low = np.maximum(starts - padding, offsets[rows])
        high = np.minimum(starts + lengths + padding, offsets[rows + 1])
        return np.stack(
            [
                rows[is_new_span],
                items[is_new_span],
                low[is_new_span],
                high[np.roll(is_new_span, -1)],
            ]
        )


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for the items of a ``benchmark`` with ``item_id`` and ``text`` columns.

    An item has leaked into a document if its word-level edit distance to some span is at most ``edit_rate`` times its
    word count. Exact matches are always found, and there are no false positives. At the maximum allowed distance,
    recall is roughly ``recall`` or better, whether the edits are scattered or contiguous. Items with fewer than
    ``least_words`` words must match exactly. If their words also total fewer than ``least_bytes`` bytes, they would
    match by chance and are skipped; a warning reports how many. Duplicate items count once. A large benchmark is split
    into blocks of about ``block_bytes``, with one pass over the documents per block.
    """

    benchmark: DataFrame
    edit_rate: float = 0.2
    recall: float = 0.95
    least_words: int = 5
    block_bytes: int = 8 << 20
    seed: int = 0
    least_bytes: int = MIN_ITEM_BYTES

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate < 0.5
            and 0 < self.recall < 1
            and min(self.least_words, self.least_bytes) >= 1
        ):
            raise ValueError(
                "edit_rate must be below 0.5, recall between 0 and 1, and the least sizes positive"
            )

    def leaks(self, documents_df: DataFrame) -> DataFrame:
        """Return one row per document and leaked item. A document without words has no leaks.

        The columns are ``doc_id``, ``item_id``, ``item_words``, ``edits`` (the edit distance of the closest match)
        and ``stop`` (that match's exclusive end position in the document, in words).
        """
        items_df = self._items()
        block_dfs = (
            documents_df.select("doc_id", F.inline_outer(leaks_col))
            for leaks_col in self._searches(items_df)
        )
        leaks_df = reduce(DataFrame.unionByName, block_dfs).join(
            items_df.select("item", "item_id"), "item"
        )
        return leaks_df.select("doc_id", "item_id", "item_words", "edits", "stop")

    def drop_leaks(self, documents_df: DataFrame) -> DataFrame:
        """Remove the documents that contain a leaked item.

        The first benchmark block is applied as a filter during the scan. Only additional blocks need an anti join.
        """
        in_first_block, *in_other_blocks = (
            F.size(leaks_col) > 0 for leaks_col in self._searches(self._items())
        )
        filtered_df = documents_df.filter(~in_first_block)
        join_key = content_key().alias("key")
        if not in_other_blocks:
            return filtered_df
        leaked_keys_df = reduce(
            DataFrame.union,
            (
                documents_df.filter(has_leak).select(join_key)
                for has_leak in in_other_blocks
            ),
        )
        keyed_df = filtered_df.select(F.struct("*").alias("document"), join_key)
        return keyed_df.join(
            broadcast_if_small(leaked_keys_df.distinct()), "key", "left_anti"
        ).select("document.*")

    def _items(self) -> DataFrame:
        items_df = self.benchmark.select(
            "item_id", sanitize_utf8().alias("text")
        ).distinct()
        return materialize(items_df.withColumn("item", F.monotonically_increasing_id()))

    def _searches(self, items_df: DataFrame) -> Iterator[Column]:
        """Yield one array column per benchmark block, listing the block's items found in each document."""
        num_blocks = (
            items_df.agg(sum_or_zero(F.octet_length("text"))).first()[0]
            // self.block_bytes
            + 1
        )
        for block_id in range(num_blocks):
            yield self._search(
                items_df.filter(
                    F.pmod(F.xxhash64("item"), F.lit(num_blocks)) == block_id
                )
            )

    def _search(self, items_df: DataFrame) -> Column:
        block = items_df.select("item", "text").toArrow()
        texts = block["text"].combine_chunks()
        index = BenchmarkIndex.of(
            texts,
            self.edit_rate,
            self.recall,
            self.least_words,
            self.seed,
            self.least_bytes,
        )
        if index.skipped:
            logger.warning(
                "%d of %d benchmark items are too short to search for.",
                index.skipped,
                len(texts),
            )
        return make_text_udf(
            partial(index.search, names=block["item"].combine_chunks()), LEAKS_SCHEMA
        )(sanitize_utf8())
