"""Tests for stored tables with late, tied, duplicate or interrupted updates."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.building import (
    hours_after_season_start,
    matches,
    make_match_record,
    table,
    update,
    updates,
    values,
)
from touchline.jobs.stores import MatchHistory, MatchStore, StandingsStore
from touchline.sources.tables import stream_table
from touchline.storage.batches import BatchLog, KeyedTable
from touchline.storage.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_shared_folder,
)
from touchline.storage.sizes import STORE_BUCKETS_SETTING
from touchline.streaming.feed import DeliveryLog

KEY_VALUE_SCHEMA = "key string, value int"


def test_keyed_table_supports_upserts_deletes_and_time_travel(spark, tmp_path):
    store = KeyedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        bucket_by=["key"],
        merge_every=2,
    )
    assert values(store.read()) == []
    store.write(0, table(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), ("c", None)]))
    store.replace(
        1,
        store.read(),
        table(spark, KEY_VALUE_SCHEMA, [("b", None), ("c", None), ("d", 2)]),
    )
    store.write(2, table(spark, KEY_VALUE_SCHEMA, [("d", 3)]))
    store.write(3, table(spark, KEY_VALUE_SCHEMA, [("a", 4)]))

    assert values(store.read_batch(1), "key") == [("a",), ("b",), ("d",)]
    assert values(store.read(before=2)) == [("b", None), ("c", None), ("d", 2)]
    assert values(store.read()) == [("a", 4), ("b", None), ("c", None), ("d", 3)]
    assert values(
        store.read(matching=table(spark, "key string", [("a",), ("a",), ("z",)]))
    ) == [("a", 4)]
    assert {Path(file).parents[1].name for file in store.read().inputFiles()} == {
        "batch=0",
        "merged=1-2",
        "batch=3",
    }


@pytest.mark.parametrize(
    "kind", [BatchLog, partial(KeyedTable, keys=["key"])], ids=["log", "keyed"]
)
def test_compaction_excludes_batches_that_may_be_retried(spark, tmp_path, kind):
    store = kind(spark, str(tmp_path), KEY_VALUE_SCHEMA, merge_every=2)
    for batch_id, key in enumerate("abcdef"):
        store.write(batch_id, table(spark, KEY_VALUE_SCHEMA, [("abandoned", batch_id)]))
        store.write(batch_id, table(spark, KEY_VALUE_SCHEMA, [(key, batch_id)]))
    assert values(store.read()) == [
        (key, batch_id) for batch_id, key in enumerate("abcdef")
    ]
    assert {Path(file).parent.name for file in store.read().inputFiles()} == {
        "batch=0",
        "merged=1-4",
        "batch=5",
    }


def test_single_match_batch_reads_only_matching_buckets(spark, tmp_path, configure):
    configure(STORE_BUCKETS_SETTING, 4)
    MatchHistory(spark, str(tmp_path)).load_listing(
        matches(spark, *(make_match_record(n, "Ash", "Birch") for n in range(40)))
    )
    unrelated_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if 7 not in pq.read_table(path)["match_id"].to_pylist()
    ]
    backups = {path: path.read_bytes() for path in unrelated_files}
    assert len(backups) == 6
    for path in backups:
        path.write_bytes(b"damaged on purpose, so that reading it would fail")

    configure(STORE_BUCKETS_SETTING, 5)
    history = MatchHistory(spark, str(tmp_path))
    history.add(
        updates(spark, update(1, 4, make_match_record(7, "Ash", "Birch", "1-0")))
    )
    for path, content in backups.items():
        path.write_bytes(content)
    assert values(history.read().filter("match_id = 7"), "version_no", "status") == [
        (1, "SCHEDULED"),
        (2, "FINISHED"),
    ]
    assert history.read().count() == 41


def test_backlog_is_split_into_micro_batches_without_data_loss(spark, tmp_path):
    for n in range(3):
        table(
            spark, "match_updates", [update(n, n, make_match_record(n, "A", "B"))]
        ).write.parquet(f"{tmp_path}/in", "append")
    job = DeliveryLog(spark, str(tmp_path / "log"))
    query = job.start(
        stream_table(spark, f"{tmp_path}/in", "match_updates", trigger_bytes=1)
    )
    query.awaitTermination()
    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [1, 1, 1]
    assert values(job.read(), "update_id") == [(0,), (1,), (2,)]


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    store = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    store.write(0, table(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    writer = table(spark, KEY_VALUE_SCHEMA, [("a", 2), ("b", 2)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        str(tmp_path / "batch=1")
    )
    assert (store.next_batch(), values(store.read())) == (1, [("a", 1)])
    store.write(1, table(spark, KEY_VALUE_SCHEMA, [("a", 3)]))
    assert values(store.read()) == [("a", 3)]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    assert new_scratch_path(spark, "example").startswith(get_shared_folder(spark))
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(file.removeprefix("file:"))
            for file in materialize(outer_scope_df).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)
    assert outer_scope_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_merge_keeps_latest_version_regardless_of_batch_order(spark, tmp_path):
    store = MatchStore(spark, str(tmp_path))
    store.load_listing(
        matches(
            spark, *(make_match_record(n, "Ash", "Birch", "1-0") for n in (1, 2, 3))
        )
    )
    cancelled_match = make_match_record(1, None, "Birch", status="CANCELLED")
    first_batch_df = updates(
        spark,
        update(8, 0, cancelled_match),
        update(5, 1, make_match_record(4, "A", "B")),
    )
    second_batch_df = updates(
        spark,
        update(7, 0, make_match_record(1, "Ash", "Birch", "7-0")),
        update(6, -1, make_match_record(2, "Ash", "Birch", "6-0")),
        *[update(9, 2, make_match_record(4, "A", "B", "9-0", season=2023))] * 2,
    )
    for batch_df in (first_batch_df, second_batch_df, first_batch_df):
        store.merge(batch_df)
    assert values(
        store.read(), "match_id", "season", "home_team", "home_goals", "action"
    ) == [
        (1, 2022, None, None, "updated"),
        (2, 2022, "Ash", 1, "kept"),
        (3, 2022, "Ash", 1, "kept"),
        (4, 2023, "A", 9, "inserted"),
    ]


def test_late_update_revises_validity_intervals(spark, tmp_path, either_plan):
    history = MatchHistory(spark, str(tmp_path))
    history.load_listing(matches(spark, make_match_record(1, "Ash", "Birch")))
    history.add(
        updates(
            spark,
            update(1, 4, make_match_record(1, "Ash", "Birch")),
            update(2, 6, make_match_record(1, "Ash", "Birch", "1-0")),
        )
    )
    late_updates_df = updates(
        spark, update(3, 2, make_match_record(1, "Ash", "Birch", status="POSTPONED"))
    )
    history.add(late_updates_df)
    history.add(late_updates_df)
    assert values(
        history.read(), "version_no", "status", "valid_from", "valid_to", "is_current"
    ) == [
        (
            1,
            "SCHEDULED",
            hours_after_season_start(0),
            hours_after_season_start(2),
            False,
        ),
        (
            2,
            "POSTPONED",
            hours_after_season_start(2),
            hours_after_season_start(4),
            False,
        ),
        (
            3,
            "SCHEDULED",
            hours_after_season_start(4),
            hours_after_season_start(6),
            False,
        ),
        (4, "FINISHED", hours_after_season_start(6), None, True),
    ]


@pytest.mark.parametrize("method", ["refresh", "adjust"])
def test_standings_reflect_moved_and_cancelled_games_after_retry(
    spark, tmp_path, monkeypatch, method
):
    store = StandingsStore(
        spark, str(tmp_path), table(spark, "team_aliases", [("Ash FC", "Ash")])
    )
    store.load_listing(
        matches(
            spark,
            make_match_record(1, "Ash", "Birch", "1-0"),
            make_match_record(2, "Cedar", "Ash", "1-0"),
            make_match_record(3, "Dale", "Elm", "1-0", competition="E1"),
            make_match_record(4, "Ash", "Birch", "0-0", season=2021),
        )
    )
    updates_df = updates(
        spark,
        update(1, 1, make_match_record(1, "Ash FC", "Birch", "0-1")),
        update(2, 1, make_match_record(2, "Cedar", "Ash", status="CANCELLED")),
        update(3, 1, make_match_record(3, "Dale", "Elm", "1-0", competition="E2")),
    )
    apply_updates = getattr(store, method)
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "replace", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply_updates(updates_df)
    for _ in range(2):
        apply_updates(updates_df)
        assert values(
            store.read(),
            "competition",
            "season",
            "position",
            "team",
            "points",
            "refreshed",
        ) == [
            ("E0", 2021, 1, "Ash", 1, False),
            ("E0", 2021, 2, "Birch", 1, False),
            ("E0", 2022, 1, "Birch", 3, True),
            ("E0", 2022, 2, "Ash", 0, True),
            ("E2", 2022, 1, "Dale", 3, True),
            ("E2", 2022, 2, "Elm", 0, True),
        ]
    rewritten_df = spark.read.parquet(str(tmp_path / "standings")).filter("batch > 0")
    assert values(rewritten_df.select("batch", "season").distinct()) == [(1, 2022)]
