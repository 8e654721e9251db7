"""Jobs that monitor the live feed. Each consumes a stream of the provider's nested update records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline.jobs.stores import MATCH_KEY_COLUMNS, PerMatchView
from touchline.operators import feed
from touchline.operators.matches import flatten_records, has_final_score
from touchline.operators.versions import score_corrections
from touchline.rules import LEAGUE_KEY, STANDARD_RULES, Rules
from touchline.storage.batches import BatchLog, KeyedTable
from touchline.streaming.job import MicroBatchJob, StreamJob


class DeliveryLog(StreamJob):
    """Write each delivery exactly once to a flat Parquet log, deduplicating by update ID in Spark's state store."""

    SCHEMA = (
        "update_id bigint, match_id bigint, competition string, season int, status string, home_goals int, "
        "away_goals int, last_updated timestamp_ntz, received_day date, lag_seconds bigint"
    )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        deliveries = feed.deduplicate_deliveries(
            flatten_records(stream),
            *(
                "match_id",
                *LEAGUE_KEY,
                "status",
                "home_goals",
                "away_goals",
                "last_updated",
            ),
            F.col("received_at").cast("date").alias("received_day"),
            feed.lag_seconds().alias("lag_seconds"),
        )
        return deliveries.writeStream.format("parquet").option(
            "path", f"{self.folder}/deliveries"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/deliveries")


class FeedHealth(StreamJob):
    """Track feed volume and lag per competition and hour. A late delivery updates the window it belongs to."""

    SCHEMA = (
        "competition string, window_start timestamp_ntz, updates bigint, finished_updates bigint, "
        "late_updates bigint, max_lag_seconds bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = STANDARD_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self._hours = KeyedTable(
            spark, f"{folder}/hours", self.SCHEMA, ["competition", "window_start"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        hourly_writer = feed.hourly_health(stream, self.rules).writeStream.outputMode(
            "update"
        )
        return hourly_writer.foreachBatch(
            lambda batch_df, batch_id: self._hours.write(batch_id, batch_df)
        )

    def read(self) -> DataFrame:
        return self._hours.read()


class ScoreCorrections(MicroBatchJob):
    """Record an alert for each change to a published final score. Out-of-order versions revise existing alerts."""

    SCORE = "match_id bigint, last_updated timestamp_ntz, update_id bigint, home_goals int, away_goals int"
    ALERT = (
        "update_id bigint, match_id bigint, corrected_at timestamp_ntz, old_score string, new_score string, "
        "outcome_changed boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = STANDARD_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self._alerts = PerMatchView(
            BatchLog(
                spark, f"{folder}/final_scores", self.SCORE, bucket_by=MATCH_KEY_COLUMNS
            ),
            KeyedTable(
                spark,
                f"{folder}/alerts",
                self.ALERT,
                ["match_id", "update_id"],
                bucket_by=MATCH_KEY_COLUMNS,
            ),
            score_corrections,
        )

    def load_listing(self, listing: DataFrame) -> None:
        """Load the initial final scores from the flat listing, unless the job has already run."""
        self._alerts.load_listing(listing.filter(has_final_score(self.rules)))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return flatten_records(stream).filter(has_final_score(self.rules))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.add(batch_df)

    def read(self) -> DataFrame:
        return self._alerts.read()


class OverdueResults(MicroBatchJob):
    """Track each live match's start and finish times. A match is flagged overdue until an on-time result is known."""

    EVENT = (
        "match_id bigint, last_updated timestamp_ntz, update_id bigint, status string"
    )
    DURATION = (
        "match_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, duration_seconds bigint, "
        "overdue boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = STANDARD_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        self._durations = PerMatchView(
            BatchLog(
                spark, f"{folder}/events", self.EVENT, bucket_by=MATCH_KEY_COLUMNS
            ),
            KeyedTable(
                spark,
                f"{folder}/durations",
                self.DURATION,
                MATCH_KEY_COLUMNS,
                bucket_by=MATCH_KEY_COLUMNS,
            ),
            lambda events: feed.match_durations(events, rules),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        status_events = stream.filter(
            F.col("status").isin("IN_PLAY", *self.rules.finished_statuses)
        )
        return status_events.select("match_id", "last_updated", "update_id", "status")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._durations.add(batch_df)

    def read(self) -> DataFrame:
        return self._durations.read()


class MatchdaySessions(MicroBatchJob):
    """Sessionize live updates per competition. A late delivery may merge two existing sessions."""

    SCHEMA = (
        "competition string, first_update timestamp_ntz, last_update timestamp_ntz, updates bigint, "
        "finished_updates bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = STANDARD_RULES
    ) -> None:
        super().__init__(spark, folder, rules)
        keys = ["competition", "first_update"]
        self._sessions = KeyedTable(
            spark, f"{folder}/sessions", self.SCHEMA, keys, bucket_by=["competition"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        live_updates = stream.filter(
            F.col("status").isin(
                *self.rules.live_statuses, *self.rules.finished_statuses
            )
        )
        return feed.deduplicate_deliveries(
            live_updates, "competition", "status", "last_updated"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        existing = self._sessions.read(
            before=batch_id, matching=batch_df.select("competition")
        )
        merged = feed.merge_sessions(
            existing.unionByName(feed.hourly_sessions(batch_df, self.rules))
        )
        self._sessions.replace(batch_id, existing, merged)

    def read(self) -> DataFrame:
        return self._sessions.read()
