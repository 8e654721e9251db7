"""Tests for streaming jobs with late and duplicate events. The job is restarted for every batch."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    hours_after_season_start,
    make_match_response,
    matches,
    payload,
    make_match_record,
    make_team_results,
    table,
    update,
    values,
)
from touchline.sinks.files import write_files
from touchline.sources.responses import payloads_to_files
from touchline.sources.tables import stream_table
from touchline.storage.batches import KeyedTable
from touchline.streaming.feed import (
    DeliveryLog,
    FeedHealth,
    MatchdaySessions,
    OverdueResults,
    ScoreCorrections,
)
from touchline.streaming.payloads import PayloadIngest
from touchline.streaming.teams import LiveStandings, TeamForm

IN_PLAY_MATCH = make_match_record(1, "Ash", "Birch", "0-0", status="IN_PLAY")
FINISHED = make_match_record(1, "Ash", "Birch", "1-0")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Append input rows and run a job. With ``crash``, fail once just after that ``KeyedTable`` method, then retry."""
    input_dir = str(tmp_path / "inbox")

    def run_batch(job, *rows, schema="match_updates", crash=None):
        table(spark, schema, rows).write.mode("append").parquet(input_dir)
        if crash:
            original_method = getattr(KeyedTable, crash)
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="division by zero"
            ):
                patch.setattr(
                    KeyedTable, crash, lambda *args: (original_method(*args), 1 / 0)
                )
                job.start(stream_table(spark, input_dir, schema)).awaitTermination()
        job.start(stream_table(spark, input_dir, schema)).awaitTermination()
        return job.read()

    return run_batch


def test_delivery_log_deduplicates_across_restarts(spark, folder, deliver):
    first_update = update(1, 0, IN_PLAY_MATCH, lag_seconds=1.9)
    early_update = update(2, 0, IN_PLAY_MATCH, lag_seconds=-1.9)
    deliver(
        DeliveryLog(spark, folder),
        first_update,
        first_update,
        update(3, 9000, FINISHED),
    )
    log_df = deliver(DeliveryLog(spark, folder), first_update, early_update)
    assert values(log_df, "update_id", "lag_seconds", "received_day")[:2] == [
        (1, 1, date(2022, 8, 6)),
        (2, -1, date(2022, 8, 6)),
    ]
    assert log_df.count() == 3


def test_update_arriving_weeks_late_revises_its_event_time_window(
    spark, folder, deliver
):
    on_time_update = update(1, 0.5, IN_PLAY_MATCH, lag_seconds=3600)
    deliver(FeedHealth(spark, folder), on_time_update, update(2, 1, IN_PLAY_MATCH))
    hourly_df = deliver(
        FeedHealth(spark, folder),
        on_time_update,
        update(3, 0.9, FINISHED, lag_seconds=3e6),
        crash="write",
    )
    assert values(hourly_df) == [
        ("E0", hours_after_season_start(0), 2, 1, 1, 3_000_000),
        ("E0", hours_after_season_start(1), 1, 0, 0, 0),
    ]


def test_out_of_order_score_backdates_correction_alert(spark, folder, deliver):
    job = ScoreCorrections(spark, folder)
    corrected_match = make_match_record(1, "Ash", "Birch", "1-1")
    job.load_listing(matches(spark, FINISHED))
    assert values(deliver(job, update(1, 5, corrected_match))) == [
        (1, 1, hours_after_season_start(5), "1-0", "1-1", True)
    ]
    late_updates = (
        update(2, 3, corrected_match),
        update(3, 6, make_match_record(1, "Ash", "Birch", "2-2")),
        update(1, 5, corrected_match),
    )
    assert values(
        deliver(ScoreCorrections(spark, folder), *late_updates, crash="replace")
    ) == [
        (2, 1, hours_after_season_start(3), "1-0", "1-1", True),
        (3, 1, hours_after_season_start(6), "1-1", "2-2", False),
    ]


def test_update_older_than_initial_snapshot_triggers_no_alert(spark, folder, deliver):
    job = ScoreCorrections(spark, folder)
    job.load_listing(matches(spark, FINISHED))
    assert (
        values(deliver(job, update(1, -1, make_match_record(1, "Ash", "Birch", "5-5"))))
        == []
    )


def test_result_is_overdue_unless_match_finishes_within_three_hours(
    spark, folder, deliver, either_plan
):
    def process_updates(*rows):
        return values(
            deliver(OverdueResults(spark, folder), *rows), "duration_seconds", "overdue"
        )

    assert process_updates(update(1, 4.5, FINISHED), update(2, 1, IN_PLAY_MATCH)) == [
        (None, True)
    ]
    assert process_updates(update(3, 4, FINISHED)) == [(3 * 3600, False)]
    assert process_updates(update(4, 0.5, IN_PLAY_MATCH)) == [(None, True)]


def test_late_update_merges_two_sessions(spark, folder, deliver):
    first_update = update(1, 0, IN_PLAY_MATCH)
    sessions_df = deliver(
        MatchdaySessions(spark, folder),
        first_update,
        update(2, 4, FINISHED),
        update(3, 6.001, IN_PLAY_MATCH),
    )
    assert sessions_df.count() == 3
    assert values(
        deliver(
            MatchdaySessions(spark, folder),
            first_update,
            update(4, 2, IN_PLAY_MATCH),
            crash="replace",
        )
    ) == [
        ("E0", hours_after_season_start(0), hours_after_season_start(4), 3, 1),
        ("E0", hours_after_season_start(6.001), hours_after_season_start(6.001), 1, 0),
    ]


def test_live_standings_retract_cancelled_result(spark, folder, deliver):
    job = LiveStandings(spark, folder, table(spark, "team_aliases", []))
    job.load_listing(matches(spark, FINISHED))
    cedar_win = make_match_record(2, "Cedar", "Ash", "4-0")
    standings_df = deliver(job, update(1, 1, cedar_win), crash="replace")
    assert values(standings_df, "position", "team", "played") == [
        (1, "Cedar", 1),
        (2, "Ash", 2),
        (3, "Birch", 1),
    ]
    standings_df = deliver(
        job, update(2, 2, {**cedar_win, "status": "CANCELLED"}), update(1, 1, cedar_win)
    )
    assert values(standings_df, "position", "team", "played") == [
        (1, "Ash", 1),
        (2, "Birch", 1),
    ]


def test_late_arriving_loss_shortens_unbeaten_streak(spark, folder, deliver):
    job = TeamForm(spark, folder, table(spark, "team_aliases", []))
    games = make_team_results("Ash", "WLLWLWWWDWW")

    def update_ash_form(*rows, **kwargs):
        return values(
            deliver(job, *rows, schema="league_matches", **kwargs).filter(
                "team = 'Ash'"
            )
        )

    assert update_ash_form(games[0], *games[2:4], *games[5:]) == [
        ("Ash", 9, "WWDWW", 7, 11)
    ]
    assert update_ash_form(games[1]) == [("Ash", 10, "WWDWW", 7, 11)]
    assert update_ash_form(games[4], crash="write") == [("Ash", 11, "WWDWW", 6, 11)]


def test_out_of_order_response_updates_only_first_seen_for_existing_match(
    spark, folder, tmp_path
):
    def ingest_payloads(*payloads):
        write_files(
            payloads_to_files(table(spark, "match_payloads", payloads)),
            str(tmp_path / "inbox"),
        )
        job = PayloadIngest(spark, folder)
        job.catch_up(str(tmp_path / "inbox"))
        return job

    response_with_duplicates = make_match_response(
        (1, "A", "B", 1, 0), (1, "A", "B", 2, 0), (None, "C", "D", 0, 0)
    )
    ingest_payloads(payload(1, 5, response_with_duplicates), payload(2, 6, ""))
    truncated_response = make_match_response((1, "A", "B", 8, 8))[:-2]
    job = ingest_payloads(
        payload(
            3,
            1,
            make_match_response((1, "A", "B", None, None), (2, "C", "D", None, None)),
        ),
        payload(4, 9, truncated_response),
    )
    assert values(job.read(), "match_id", "home_goals", "first_seen", "last_seen") == [
        (1, 2, hours_after_season_start(1), hours_after_season_start(5)),
        (2, None, hours_after_season_start(1), hours_after_season_start(1)),
    ]
    assert values(job.quarantined(), "payload_id", "verdict") == [
        (2, "no_body"),
        (4, "not_json"),
    ]


def test_small_response_files_are_packed_into_few_tasks(
    spark, folder, tmp_path, configure, monkeypatch
):
    configure("spark.sql.sources.parallelPartitionDiscovery.parallelism", 10_000)
    configure("spark.sql.files.openCostInBytes", "4m")
    configure("spark.sql.files.minPartitionNum", 8)
    payloads = [
        payload(n, n, make_match_response((n, "A", "B", 1, 0))) for n in range(800)
    ]
    write_files(
        payloads_to_files(table(spark, "match_payloads", payloads)),
        str(tmp_path / "inbox"),
    )
    job, queries = PayloadIngest(spark, folder), []
    original_start = job.start
    monkeypatch.setattr(
        job,
        "start",
        lambda stream: queries.append(original_start(stream)) or queries[0],
    )
    job.catch_up(str(tmp_path / "inbox"))

    tracker = spark.sparkContext.statusTracker()
    job_infos = map(
        tracker.getJobInfo, tracker.getJobIdsForGroup(str(queries[0].runId))
    )
    stages = [
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= 16
    assert job.read().count() == 800
