"""Jobs that keep standings and team form up to date. Each consumes a stream of the provider's nested records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.jobs.stores import StandingsStore
from touchline.operators.form import (
    form_measures,
    newest_first,
    unbeaten_measures,
    with_recency,
)
from touchline.operators.groups import GroupedRows, running_count
from touchline.operators.matches import flatten_records, team_games
from touchline.operators.names import with_canonical_names
from touchline.operators.standings import RECORD_COLUMNS
from touchline.rules import STANDARD_RULES, TEAM_KEY, Rules
from touchline.storage.batches import KeyedTable
from touchline.storage.scratch import materialize, materialize_if_needed
from touchline.storage.sizes import hint_shuffle_join_if_large
from touchline.streaming.job import BROADCAST_THRESHOLD_BYTES, MicroBatchJob


class LiveStandings(MicroBatchJob):
    """Maintain league standings from the live feed, retracting results that are later corrected or annulled."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        aliases: DataFrame,
        rules: Rules = STANDARD_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._store = StandingsStore(spark, folder, aliases, rules)

    def load_listing(self, listing: DataFrame) -> None:
        """Load the initial state from the flat listing, unless the job has already run."""
        self._store.load_listing(listing)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return flatten_records(stream)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.adjust(batch_df)

    def read(self) -> DataFrame:
        return self._store.read().select(
            *TEAM_KEY, *RECORD_COLUMNS, "points", "position"
        )


class TeamForm(MicroBatchJob):
    """Track each team's form and current unbeaten run across all competitions.

    Matches may arrive out of order, but each must arrive only once. Only games that can still affect the output
    are retained: each team's last ``rules.form_games`` games, and all games from its latest loss onward.
    """

    GAME = (
        "team string, match_id bigint, kickoff timestamp_ntz, result string, points int"
    )
    FORM = "team string, played bigint, form string, games_since_loss bigint, last_match_id bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        aliases: DataFrame,
        rules: Rules = STANDARD_RULES,
    ) -> None:
        super().__init__(spark, folder, rules)
        self._aliases = aliases
        make_team_table = partial(
            KeyedTable,
            spark,
            bucket_by=["team"],
            broadcast_bytes=BROADCAST_THRESHOLD_BYTES,
        )
        self._games = make_team_table(
            f"{folder}/recent_games", self.GAME, ["team", "match_id"]
        )
        self._form = make_team_table(f"{folder}/form", self.FORM, ["team"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        matches = with_canonical_names(flatten_records(stream), self._aliases)
        return team_games(matches, self.rules).select(self._games.columns)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            batch_df.groupBy("team").agg(F.count("*").alias("new_games"))
        )
        existing_games = materialize_if_needed(
            self._games.read(before=batch_id, matching=batch_counts.select("team"))
        )
        history = with_recency(
            GroupedRows.of(existing_games.unionByName(batch_df), ["team"])
        )
        history = materialize(
            history.before(
                newest_first(), later_losses=running_count(F.col("result") == "L")
            ).rows
        )
        should_retain = (F.col("recency") <= self.rules.form_games) | (
            F.col("later_losses") == 0
        )
        self._games.replace(batch_id, existing_games, history.filter(should_retain))

        current_form = history.groupBy("team").agg(
            *form_measures(self.rules),
            *unbeaten_measures(),
            F.min_by("match_id", "recency").alias("last_match_id"),
        )
        prior_counts = self._form.read(
            before=batch_id, matching=batch_counts.select("team")
        ).select("team", "played")
        joined = current_form.join(
            hint_shuffle_join_if_large(batch_counts, BROADCAST_THRESHOLD_BYTES), "team"
        )
        joined = joined.join(
            hint_shuffle_join_if_large(prior_counts, BROADCAST_THRESHOLD_BYTES),
            "team",
            "left",
        )
        self._form.write(
            batch_id,
            joined.withColumn("played", F.zeroifnull("played") + F.col("new_games")),
        )

    def read(self) -> DataFrame:
        return self._form.read()
