"""Tests that the team form job avoids broadcast joins when there are many teams."""

from hashlib import sha256

from tests.building import make_match_record, table, values
from touchline.sources.tables import stream_table
from touchline.storage.batches import KeyedTable
from touchline.streaming.teams import TeamForm


def test_batch_with_many_teams_avoids_broadcast_joins(
    spark, tmp_path, monkeypatch, capsys
):
    # Hashed names compress poorly, so a few thousand synthetic teams are enough to make a large table.
    teams = [sha256(str(n).encode()).hexdigest() for n in range(6000)]
    original_write = KeyedTable.write
    monkeypatch.setattr(
        KeyedTable,
        "write",
        lambda self, batch, rows: (rows.explain(), original_write(self, batch, rows)),
    )
    job = TeamForm(spark, str(tmp_path / "job"), table(spark, "team_aliases", []))
    input_dir = str(tmp_path / "inbox")
    for day, score in enumerate(["1-0", "1-1"]):
        games = [
            make_match_record(n + day, *teams[n : n + 2], score, day=day)
            for n in range(0, len(teams), 2)
        ]
        table(spark, "league_matches", games).write.mode("append").parquet(input_dir)
        # The first batch only joins against empty tables, so discard its plan and check the last batch's.
        capsys.readouterr()
        job.start(stream_table(spark, input_dir, "league_matches")).awaitTermination()
    job.read().explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert values(job.read().groupBy("played", "form").count()) == [
        (2, "LD", 3000),
        (2, "WD", 3000),
    ]
