"""Test the named corpus queries and pipeline on the shared tables against reference results and held-out labels."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import (
    test_language_model,
    test_mixing,
    test_quality,
    test_repeats,
    test_simhash,
)
from tests.llm.corpus import to_multiset, documents, make_edge_case_rows
from touchline.llm import queries
from touchline.llm.__main__ import main
from touchline.storage.scratch import materialize


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def get_fold(doc_id: int, num_folds: int) -> int:
    return crc32(str(doc_id).encode()) % num_folds


def find_verbatim_leaks(rows: list[tuple], data_dir: str) -> set[tuple[int, int]]:
    items = read_table_rows(data_dir, "benchmark")
    return {
        (row[0], item_id)
        for row in rows
        for item_id, text in items
        if text.casefold() in row[1].casefold()
    }


@pytest.fixture(scope="module")
def corpus(medium_data) -> list[tuple]:
    return read_table_rows(medium_data, "documents")


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, medium_data, corpus
):
    scored = queries.language_model_scores(spark, medium_data).collect()
    expected = test_language_model.reference_unigram_scores(
        [row for row in corpus if get_fold(row[0], 10)], corpus
    )
    test_language_model.assert_unigram_scores(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in scored], expected
    )
    assert {row.train_tokens for row in scored} == {
        sum(row.n_tokens for row in scored if get_fold(row.doc_id, 10))
    }
    beats_baseline = [row.score > row.base_score for row in scored if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_mined_rules_extend_static_url_rules(spark, large_data):
    verdicts = queries.url_verdicts(spark, large_data).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(
        page[0] for page in read_table_rows(large_data, "pages")
    )
    static_rules = {(rule.name, rule.verdict) for rule in queries.URL_RULES}
    assert {(row.rule, row.verdict) for row in verdicts if row.rule} == static_rules
    assert {row.verdict for row in verdicts if row.mined_rule} == {"allow", "block"}


def test_simhash_groups_match_all_pairs_reference(spark, medium_data, corpus):
    doc_fingerprints = [
        (row[0], test_simhash.reference_fingerprint(row[1])) for row in corpus
    ]
    assert to_multiset(queries.simhash_groups(spark, medium_data)) == to_multiset(
        test_simhash.reference_components(doc_fingerprints, 2)
    )


def test_quality_cutoffs_reject_bad_documents_and_keep_good_ones(
    spark, medium_data, corpus
):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, medium_data).collect()
    }
    assert to_multiset(row[:7] for row in verdicts.values()) == to_multiset(
        test_quality.reference_metrics(*row[:2]) for row in corpus
    )
    labelled = [
        (quality, verdicts[doc_id])
        for doc_id, quality, _ in read_table_rows(medium_data, "labels")
    ]
    confusion = Counter(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert (
        confusion[1, False] < 0.02 * confusion[1, True]
        and confusion[0, False] > confusion[0, True]
    )


def test_source_mixture_meets_targets(spark, medium_data, corpus):
    usage = queries.source_mixture(spark, medium_data).collect()
    test_mixing.assert_meets_targets(usage, corpus)
    assignments = {
        (int(slot), row.source)
        for row in usage
        if row.taken
        for slot in row.slots.split(", ")
    }
    assert assignments and sorted(slot for slot, _ in assignments) == list(
        range(len(assignments))
    )


def test_repeated_passages_match_brute_force_reference(spark, small_data):
    expected = test_repeats.reference_remove_repeats(
        read_table_rows(small_data, "documents"), 200
    )
    digests = [
        (i, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for i, size, spans, retained in expected
    ]
    assert to_multiset(queries.repeated_passages(spark, small_data)) == to_multiset(
        digests
    )


def test_language_detection_is_accurate_on_held_out_documents(
    spark, medium_data, corpus
):
    predictions_df = (
        queries.document_languages(spark, medium_data)
        .filter("held_out")
        .select("doc_id", "lang_pred")
    )
    expected = to_multiset(
        (row[0], row[2]) for row in corpus if get_fold(row[0], 4) == 2
    )
    assert (to_multiset(predictions_df) & expected).total() >= 0.98 * expected.total()


def test_benchmark_leaks_match_injected_items(spark, medium_data, corpus):
    leaks_df = queries.benchmark_leaks(spark, medium_data).select("doc_id", "item_id")
    assert to_multiset(leaks_df) == to_multiset(
        find_verbatim_leaks(corpus, medium_data)
    )


def test_shards_cover_all_documents_and_rows_move_only_to_new_shard(
    spark, medium_data, corpus
):
    rows = queries.document_shards(spark, medium_data).collect()
    texts = [(row[0], row[1].encode()) for row in corpus]
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (doc_id, len(text) + 1, crc32(text), "key") for doc_id, text in texts
    )
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}


def test_detects_held_out_toxic_documents(spark, large_data):
    predicted = {
        row.doc_id: row.predicted
        for row in queries.toxicity_scores(spark, large_data).collect()
    }
    confusion = Counter(
        (toxic, predicted[i])
        for i, _, toxic in read_table_rows(large_data, "labels")
        if get_fold(i, 5) == 0
    )
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[0, 0] > 99 * confusion[0, 1]
    )


def test_each_pipeline_stage_produces_expected_output(spark, medium_data, corpus):
    stage_dfs = [queries.read_corpus_table(spark, medium_data)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium_data)))
    assert [df.schema for df in stage_dfs[1:-1]] == [stage_dfs[0].schema] * 4
    non_toxic, deduplicated, decontaminated, mixed, sharded = (
        df.collect() for df in stage_dfs[1:]
    )

    retained_ids = {row.doc_id for row in non_toxic}
    confusion = Counter(
        (toxic, doc_id in retained_ids)
        for doc_id, _, toxic in read_table_rows(medium_data, "labels")
    )
    assert (
        confusion[1, False] > 5 * confusion[1, True]
        and confusion[0, True] > 99 * confusion[0, False]
    )
    groups = test_simhash.reference_components(
        [
            (row.doc_id, test_simhash.reference_fingerprint(row.text))
            for row in non_toxic
        ],
        2,
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {component for _, _, component in groups}
    )
    leaked_ids = {
        doc_id for doc_id, _ in find_verbatim_leaks(deduplicated, medium_data)
    }
    assert leaked_ids and to_multiset(decontaminated) == to_multiset(
        row for row in deduplicated if row.doc_id not in leaked_ids
    )
    assert set(mixed) < set(decontaminated) and set(to_multiset(mixed).values()) == {
        1,
        2,
    }
    assert sum(row.n_chars for row in mixed) == pytest.approx(
        1.5 * sum(row.n_chars for row in decontaminated), rel=0.02
    )
    assert to_multiset(row[:-1] for row in sharded) == to_multiset(mixed) and {
        row.shard for row in sharded
    } == set(range(16))


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, small_data, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_data}/{name}.parquet")
    result = to_multiset(corpus_pipeline.run(spark, str(tmp_path)).drop("shard"))
    assert result.keys() <= to_multiset(documents(spark, rows)).keys() and bool(
        result
    ) == bool(rows)


@pytest.mark.parametrize(
    "command", ["texts_without_repeats", "write_shards --shards 3"]
)
def test_cli_commands_write_text_for_every_document(
    spark, small_data, tmp_path, command
):
    main([*command.split(), "--data", small_data, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").dropna(subset="text").count() == len(
        read_table_rows(small_data, "documents")
    )
