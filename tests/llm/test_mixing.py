from collections import Counter, defaultdict
from dataclasses import replace
from math import inf, nan

import pytest

from tests.llm.corpus import (
    to_multiset,
    documents,
    make_df,
    make_edge_case_rows,
    prose,
    split,
)
from touchline.llm.mixing import (
    MixtureConfig,
    mix_blocks,
    mix_documents,
    plan_mixture,
    build_source_schedule,
    compute_source_targets,
)

MIXTURE_CONFIG = MixtureConfig(
    weights=(5, 2, 1), volume=1.5, max_epochs=2, block_words=64
)
ROWS = [
    *make_edge_case_rows(3000),
    *((100 + n, prose(n, 20 + n), "en", "cdeee"[n % 5]) for n in range(100)),
    (99, "", "en", "f"),
]


def reference_targets(rows: list[tuple]) -> dict[str | None, tuple[int, float]]:
    sizes = Counter()
    for row in rows:
        sizes[row[3]] += len(split(row[1]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)
    }, {}
    while True:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return {
                source: (
                    sizes[source],
                    targets.get(source, scale * weights.get(source, 0)),
                )
                for source in sources
            }
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def assert_meets_targets(usage: list, rows: list[tuple]) -> None:
    targets = reference_targets(rows)
    sampled_words = Counter()
    assert to_multiset(
        (row.doc_id, row.source, row.size) for row in usage
    ) == to_multiset((r[0], r[3], len(split(r[1]))) for r in rows)
    for row in usage:
        assert (row.source_size, row.target) == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5
        for source, (_, target) in targets.items()
    )


def test_schedule_follows_van_der_corput_sequence(spark):
    block_counts = {None: 3, "a": 600, "b": 0, "c": 97, "d": 1}
    block_sources = [
        source for source, count in block_counts.items() for _ in range(count)
    ]
    points = (int(f"{index:010b}"[::-1], 2) for index in range(1024))
    expected, scheduled_counts = [], Counter()
    for slot, source in enumerate(
        block_sources[point] for point in points if point < len(block_sources)
    ):
        expected.append((slot, source, scheduled_counts[source]))
        scheduled_counts[source] += 1
        assert all(
            abs(scheduled_counts[name] - (slot + 1) * count / len(block_sources)) < 3
            for name, count in block_counts.items()
        )
    quotas_df = make_df(
        spark,
        [(*item, 1) for item in block_counts.items()],
        "source string, blocks long, source_size long",
    )
    assert to_multiset(build_source_schedule(quotas_df)) == to_multiset(expected)


def test_sources_meet_targets_regardless_of_row_order(spark):
    plans = (
        plan_mixture(documents(spark, rows), MIXTURE_CONFIG)
        for rows in (ROWS, ROWS[::-1])
    )
    usage, reversed_usage = (plan.usage().drop("row").collect() for plan in plans)
    assert_meets_targets(usage, ROWS)
    assert to_multiset(usage) == to_multiset(reversed_usage)


def test_blocks_have_fixed_size_and_preserve_source_words(spark):
    weight_rows = [("e", 1.0), ("e", 3.0), (None, 1.0), ("a", None), ("b", -1.0)]
    weights_df = make_df(spark, weight_rows, "source string, weight double")
    blocks = mix_blocks(
        documents(spark, ROWS), replace(MIXTURE_CONFIG, weights=weights_df)
    ).collect()
    assert sorted(block.slot for block in blocks) == list(range(len(blocks)))
    assert sum(len(split(block.text)) != 64 for block in blocks) <= 2
    word_counts = defaultdict(Counter)
    for block in blocks:
        word_counts[block.source].update(split(block.text))
    expected_counts = {
        source: Counter(
            w for row in ROWS if row[3] == source for w in split(row[1]) * 2
        )
        for source in ("e", None)
    }
    assert word_counts == expected_counts


def test_usage_lists_slots_containing_each_document(spark):
    docs = documents(
        spark, [(n, f"{n} " * (7 * n), "en", "abc"[n % 3]) for n in range(30)]
    )
    blocks = sorted(mix_blocks(docs, MIXTURE_CONFIG).collect())
    expected = {
        n: ", ".join(str(block.slot) for block in blocks if str(n) in split(block.text))
        for n in range(30)
    }
    assert (
        dict(
            plan_mixture(docs, MIXTURE_CONFIG)
            .usage()
            .select("doc_id", "slots")
            .collect()
        )
        == expected
    )


def test_mixing_keeps_documents_intact_and_approximates_targets(spark):
    mixed_counts = to_multiset(mix_documents(documents(spark, ROWS), MIXTURE_CONFIG))
    input_counts = to_multiset(documents(spark, ROWS))
    assert all(count <= 2 * input_counts[row] for row, count in mixed_counts.items())
    for source, (_, target) in reference_targets(ROWS).items():
        sizes = {row: len(split(row[1])) for row in input_counts if row[3] == source}
        assert (
            abs(sum(size * mixed_counts[row] for row, size in sizes.items()) - target)
            <= max(sizes.values()) / 2 + 1
        )


def test_duplicate_rows_are_sampled_to_target_volume(spark):
    docs = documents(
        spark,
        [
            *[(1, "same ten words " * 3 + "again", "en", "a")] * 100,
            (2, None, "en", "a"),
        ],
    )
    assert mix_documents(docs, replace(MIXTURE_CONFIG, volume=1.334)).count() == 133


def test_ignores_non_finite_weights(spark):
    sizes_df = make_df(
        spark, [(source, 100) for source in "abcd"], "source string, size long"
    )
    weights_df = make_df(
        spark,
        [("a", 3.0), ("a", nan), ("b", 1.0), ("c", inf), ("d", nan)],
        "source string, weight double",
    )
    targets_df = compute_source_targets(
        sizes_df, MixtureConfig(weights_df, volume=0.25)
    )
    assert dict(targets_df.select("source", "target").collect()) == {
        "a": 75,
        "b": 25,
        "c": 0,
        "d": 0,
    }


@pytest.mark.parametrize("weights", [(), (1, nan), (inf,)])
def test_config_rejects_empty_or_non_finite_weight_list(weights):
    with pytest.raises(ValueError, match="finite numbers"):
        MixtureConfig(weights)


def test_handles_empty_corpus(spark):
    assert plan_mixture(documents(spark, []), MIXTURE_CONFIG).usage().collect() == []
