"""Weighted mixing of data sources using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into blocks
with a fixed word count. The schedule maps the van der Corput sequence onto the sources' cumulative proportions: each
slot's point falls in one source's interval, and a source's n-th slot is assigned its n-th block. Every source meets
its target, and any contiguous range of slots, such as a run that stops early, preserves the source proportions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf, isfinite, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import sum_or_zero
from touchline.llm.columns import WORD_PATTERN, text_or_empty, split_on_whitespace
from touchline.llm.frames import broadcast_if_small
from touchline.operators.groups import (
    GroupedRows,
    Order,
    RunningAggregate,
    null_safe_join,
    total,
)
from touchline.storage.scratch import materialize
from touchline.storage.sizes import get_shuffle_partitions


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. A budget of ``volume`` times the total word count is allocated to the sources by weight.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a list that is cycled over the sources sorted by name,
    nulls last. A source without a positive weight is allocated nothing; one with several weights uses the maximum.
    Each source is capped at ``max_epochs`` epochs, and its excess is redistributed to the others up to their own caps.
    Null, infinite and NaN weights in a DataFrame are treated as missing.
    """

    weights: DataFrame | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 1 or self.block_words < 1:
            raise ValueError(
                "volume must not be negative, and max_epochs and block_words must be positive"
            )
        if not (
            isinstance(self.weights, DataFrame)
            or (len(self.weights) and all(map(isfinite, self.weights)))
        ):
            raise ValueError(
                "a list of weights must hold finite numbers, and at least one"
            )


def _with_running_aggregates(
    sources: DataFrame, order: Order, **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates over all preceding sources. Scales to any number of sources."""
    return (
        GroupedRows.of(sources.withColumn("all", F.col("source_size") >= 0), ["all"])
        .before(order, **aggs)
        .rows
    )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        raw_weight = F.col("weight").cast("double")
        max_weights = (
            weights.filter(raw_weight < inf)
            .groupBy("source")
            .agg(F.max(raw_weight).alias("weight"))
        )
        weighted = null_safe_join(sources, max_weights, ["source"], "left")
    else:
        numbered = _with_running_aggregates(
            sources, [F.asc_nulls_last("source")], number=total(F.lit(1))
        )
        weighted = numbered.withColumn(
            "weight", F.lit(list(map(float, weights)))[F.col("number") % len(weights)]
        )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    return weighted.select("source", "source_size", weight.alias("weight"))


def compute_source_targets(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``weight`` and ``target`` word count.

    Uses water-filling: as the level (words per unit of weight) rises, sources reach their caps in order of
    cap / weight. Assuming the wrong number of capped sources underestimates the level, so the maximum estimate is used.
    """
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(_with_weights(sources, config.weights))
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    total_words, total_weight = sources.agg(
        sum_or_zero("source_size"), sum_or_zero("weight")
    ).first()
    ordered = _with_running_aggregates(
        sources.filter(weight > 0),
        [cap / weight, "source"],
        capped=total(cap),
        spent=total(weight),
    )
    estimate = (config.volume * total_words - F.col("capped")) / F.greatest(
        total_weight - F.col("spent"), weight
    )
    words_per_weight = ordered.agg(F.zeroifnull(F.max(estimate))).first()[0]
    return sources.withColumn("target", F.least(cap, words_per_weight * weight))


def _count_prior_points_below(point: Column, limit: Column, bits: int) -> Column:
    """Count the van der Corput points that precede ``point`` and are below ``limit``, in units of ``2 ** -bits``.

    Each point is its bit-reversed index. An earlier point therefore matches this one from the lowest bit up to some
    bit where it has 0 instead of 1, so each set bit contributes one arithmetic progression of earlier points.
    """

    def count_for_bit(bit: int) -> Column:
        n_terms = F.shiftright(
            limit - point.bitwiseAND(2**bit - 1) + (2 ** (bit + 1) - 1), bit + 1
        )
        return F.getbit(point, F.lit(bit)) * n_terms

    return sum(map(count_for_bit, range(bits)), F.lit(0).cast("long"))


def build_source_schedule(quotas: DataFrame) -> DataFrame:
    """Return one row per ``slot`` (consecutive from 0) with its ``source`` and ``block``, its rank in that source.

    ``quotas`` holds each ``source`` with its ``source_size`` and number of ``blocks``. The first ``2 ** bits`` points
    of the sequence are exactly the multiples of ``2 ** -bits``, so an interval n such units wide gets n slots.
    Points beyond the last interval are skipped. Ranks are computed in closed form, which avoids sorting the slots.
    """
    n_slots = quotas.agg(sum_or_zero("blocks")).first()[0]
    intervals = _with_running_aggregates(
        quotas.filter(F.col("blocks") > 0), ["source"], low=total("blocks")
    )
    low = F.col("low")
    high = F.col("low") + F.col("blocks")
    chunk_start = F.col("first")
    point = F.col("point")
    # Explode intervals in two stages of equal fan-out, repartitioning in between to spread a large source across tasks.
    stride = isqrt(n_slots) + 1
    chunks = intervals.withColumn(
        "first", F.explode(F.sequence(low, high - 1, F.lit(stride)))
    )
    points = F.sequence(chunk_start, F.least(chunk_start + stride, high) - 1)
    global_rank, n_below_high, n_below_low = (
        _count_prior_points_below(point, limit, n_slots.bit_length())
        for limit in (F.lit(n_slots), high, low)
    )
    return (
        chunks.repartition(get_shuffle_partitions(quotas.sparkSession), "first")
        .withColumn("point", F.explode(points))
        .select(
            global_rank.alias("slot"),
            "source",
            (n_below_high - n_below_low).alias("block"),
        )
    )


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text").alias("lot")


def _epoch_sort_key(epoch: Column, config: MixtureConfig) -> Column:
    """Return a document's pseudorandom sort key for an epoch, derived from its hash (``lot``)."""
    return F.xxhash64("lot", epoch.cast("int"), F.lit(config.seed)).alias("drawn")


def _build_block_segments(
    sizes: DataFrame, quotas: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return the document segments that make up each source's blocks."""
    size, quota, epoch, block = (
        F.col(name) for name in ("size", "quota", "epoch", "block")
    )
    eligible = null_safe_join(
        sizes.filter(size > 0), quotas.filter(quota > 0), ["source"], "inner"
    )
    epochs = F.sequence(F.lit(0), F.expr("int((quota - 1) div source_size)"))
    samples = eligible.withColumn("epoch", F.explode(epochs))
    samples = samples.select(
        "row",
        "doc_id",
        "source",
        "size",
        "quota",
        "epoch",
        _epoch_sort_key(epoch, config),
    )
    shuffled = (
        GroupedRows(["source"], hot=materialize(samples))
        .before(["epoch", "drawn", "row"], start=total(size))
        .rows
    )
    start = F.col("start")
    stop = F.least(F.col("start") + size, quota)
    first_block, last_block = (
        F.call_function("div", pos, F.lit(config.block_words))
        for pos in (start, stop - 1)
    )
    segment_start = F.greatest(start, block * config.block_words)
    return (
        shuffled.filter(start < quota)
        .withColumn("block", F.explode(F.sequence(first_block, last_block)))
        .select(
            *("row", "doc_id", "source", "epoch", "block"),
            (segment_start - block * config.block_words).alias("position"),
            (segment_start - start).alias("first_word"),
            (F.least(stop, (block + 1) * config.block_words) - segment_start).alias(
                "n_words"
            ),
        )
    )


@dataclass(frozen=True)
class MixturePlan:
    """A mixture plan. ``row`` is a surrogate key that distinguishes documents even if they share an ID.

    Each row of ``pieces`` maps ``n_words`` of a document, starting at ``first_word``, to a ``position`` in a ``slot``.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``row``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.

        ``slots`` is a sorted, comma-separated list of the slots containing its words, or empty if it is unused.
        """
        slots = F.array_join(
            F.sort_array(F.collect_set("slot")).cast("array<string>"), ", "
        )
        sampled = self.pieces.groupBy("row").agg(
            F.sum("n_words").alias("taken"), slots.alias("slots")
        )
        usage = null_safe_join(
            self.sizes.join(sampled, "row", "left"), self.targets, ["source"], "inner"
        )
        usage = usage.select(
            "row", "doc_id", "source", "size", "source_size", "target", "taken", "slots"
        )
        return usage.fillna({"taken": 0, "slots": ""})


def _build_plan(
    documents: DataFrame, row_id: Column, config: MixtureConfig
) -> MixturePlan:
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = materialize(
        documents.select(
            row_id.alias("row"), "doc_id", "source", word_count, _document_hash()
        )
    )
    targets = compute_source_targets(sizes, config)
    quota = F.round("target").cast("long")
    quotas = targets.withColumns(
        {"quota": quota, "blocks": F.ceil(quota / config.block_words)}
    )
    # Force a sort-merge join: Spark would estimate the schedule's size from its few pre-explode rows and broadcast it.
    schedule = build_source_schedule(quotas).hint("merge")
    segments = null_safe_join(
        _build_block_segments(sizes, quotas, config),
        schedule,
        ["source", "block"],
        "inner",
    )
    return MixturePlan(sizes, targets, segments)


def plan_mixture(documents: DataFrame, config: MixtureConfig) -> MixturePlan:
    """Plan a mixture of documents by ``source``. Texts are scanned once to count words and are never shuffled.

    Each source contributes exactly its target word count, so at most one of its documents is truncated and its last
    block may be partial. Null is treated as a regular source. Texts without words are never sampled. Duplicate rows
    count as separate documents. The plan is deterministic for the same rows and config.
    """
    return _build_plan(documents, F.monotonically_increasing_id(), config)


def _compute_sampling_cutoffs(plan: MixturePlan, config: MixtureConfig) -> DataFrame:
    """Return the last sampled epoch and sort key per ``source``, and the number of tied rows to drop (``surplus``)."""
    n_copies = F.round(F.try_divide("taken", "size")).cast("int").alias("times")
    doc_hashes = plan.sizes.select("row", "source", "lot")
    copy_counts = materialize(
        plan.usage().select("row", n_copies).join(doc_hashes, "row")
    )
    last_epoch = F.col("times") - 1
    cutoff = F.max(
        F.struct(last_epoch.alias("epoch"), _epoch_sort_key(last_epoch, config))
    ).alias("last")
    cutoffs = materialize(
        copy_counts.filter(last_epoch >= 0)
        .groupBy("source")
        .agg(cutoff)
        .select("source", "last.*")
    )
    is_surplus = (_epoch_sort_key(F.col("epoch"), config) == F.col("drawn")) & (
        last_epoch < F.col("epoch")
    )
    joined = null_safe_join(copy_counts, cutoffs, ["source"], "inner")
    return joined.groupBy("source", "epoch", "drawn").agg(
        F.count_if(is_surplus).alias("surplus")
    )


def mix_documents(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one full copy of a document for each time `plan_mixture` samples at least half of it.

    Each source's sample is a prefix of its random order, so a per-source cutoff is enough to select documents.
    Texts are therefore neither materialized nor shuffled, and are not returned in slot order; see `mix_blocks`.
    """
    cutoffs = broadcast_if_small(
        _compute_sampling_cutoffs(plan_mixture(documents, config), config)
    )
    non_empty = documents.filter(F.col("text").rlike(WORD_PATTERN)).select(
        F.struct("*").alias("document"), "source", _document_hash()
    )
    rows = null_safe_join(non_empty, cutoffs, ["source"], "inner")
    sort_key = _epoch_sort_key(F.col("epoch"), config)
    rows = rows.withColumn("in_time", sort_key <= F.col("drawn"))
    if not cutoffs.filter(F.col("surplus") > 0).isEmpty():
        is_tied = (sort_key == F.col("drawn")) & (F.col("surplus") > 0)
        order = {
            "tie": F.xxhash64(F.to_json("document")),
            "row": F.monotonically_increasing_id(),
        }
        ranked = GroupedRows(
            ["source"], hot=materialize(rows.filter(is_tied).withColumns(order))
        ).numbered("place", list(order))
        resolved_ties = ranked.rows.withColumn(
            "in_time", F.col("place") > F.col("surplus")
        )
        rows = rows.filter(~is_tied).unionByName(resolved_ties.select(rows.columns))
    n_copies = F.col("epoch") + F.col("in_time").cast("int")
    return rows.select(
        "document", F.explode(F.array_repeat(F.lit(0), n_copies))
    ).select("document.*")


def mix_blocks(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Build the training stream: each ``slot`` with its ``source`` and ``text``, one line per document segment."""
    indexed = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"
        )
    )
    plan = _build_plan(indexed, F.col("row"), config)
    segment = F.struct("slot", "source", "position", "first_word", "n_words")
    segments = plan.pieces.groupBy("row").agg(F.collect_list(segment).alias("pieces"))
    tokenized = indexed.join(segments, "row").select(
        "pieces", F.explode(F.array(split_on_whitespace())).alias("words")
    )
    words = F.slice(
        "words", (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("position", F.array_join(words, " ").alias("text")))
    )
    blocks = tokenized.select("words", F.inline("pieces")).groupBy("slot", "source")
    return blocks.agg(F.array_join(sorted_segments["text"], "\n").alias("text"))
