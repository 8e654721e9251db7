"""Stored tables that are initialized from the provider's listing and then updated incrementally.

Listings and updates have flat schemas and raw team names. Applying updates is idempotent, because a version only
ever replaces an older one. In a store with two tables, the one written last determines the next batch number, so
a run that fails between the two writes is retried from the same state.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.matches import team_games
from touchline.operators.names import with_canonical_names
from touchline.operators.standings import (
    BY_GOAL_DIFF,
    TOTAL_COLUMNS,
    aggregate_totals,
    with_positions,
)
from touchline.operators.versions import (
    get_latest_versions,
    listing_to_versions,
    state_periods,
    supersedes,
)
from touchline.rules import LEAGUE_KEY, STANDARD_RULES, TEAM_KEY, Rules
from touchline.storage.batches import BatchLog, KeyedTable
from touchline.storage.scratch import (
    materialize,
    scratch_scope,
    materialize_distinct_keys,
)

MATCH_KEY_COLUMNS = ["match_id"]
MATCH_STATE_SCHEMA = (
    "status string, kickoff timestamp_ntz, home_goals int, away_goals int"
)
STORED_MATCH_SCHEMA = (
    "match_id bigint, competition string, season int, kickoff timestamp_ntz, status string, matchday int, "
    "home_team string, away_team string, home_goals int, away_goals int, last_updated timestamp_ntz, "
    "update_id bigint, listed boolean"
)


class MatchStore:
    """The current version of every match, partitioned by season."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark,
            path,
            STORED_MATCH_SCHEMA,
            MATCH_KEY_COLUMNS,
            bucket_by=MATCH_KEY_COLUMNS,
            partition_by=["season"],
        )

    def load_listing(self, listing_df: DataFrame) -> None:
        """Write the listing as the initial snapshot, unless the store is already initialized."""
        if self.table.next_batch() == 0:
            self.table.write(
                0, listing_to_versions(listing_df).withColumn("listed", F.lit(True))
            )

    def compare(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Pair each match's latest ``update`` with its pre-batch ``stored`` version; ``wins`` flags newer updates."""
        latest_df = materialize(get_latest_versions(updates_df))
        stored_df = self.table.read(
            before=batch_id, matching=latest_df.select("match_id")
        )
        joined_df = latest_df.join(
            stored_df.select("match_id", F.struct("*").alias("stored")),
            "match_id",
            "left",
        )
        flagged_df = joined_df.withColumn(
            "listed", F.coalesce("stored.listed", F.lit(False))
        )
        versions_df = flagged_df.select(
            F.struct(*self.table.columns).alias("update"), "stored"
        )
        return versions_df.withColumn(
            "wins", supersedes(F.col("update"), F.col("stored"))
        )

    def commit(self, comparison_df: DataFrame, batch_id: int) -> None:
        """Write the updates that `compare` flagged as superseding the stored version."""
        self.table.write(batch_id, comparison_df.filter("wins").select("update.*"))

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert each match's latest update as a full row, if it is newer than the stored version."""
        with scratch_scope(self.table.spark):
            batch_id = self.table.next_batch()
            self.commit(self.compare(updates_df, batch_id), batch_id)

    def read(self) -> DataFrame:
        """Return the current matches with an ``action`` relative to the listing: inserted, updated or kept."""
        action = (
            F.when(~F.col("listed"), "inserted")
            .when(F.isnotnull("update_id"), "updated")
            .otherwise("kept")
        )
        return (
            self.table.read().withColumn("action", action).drop("update_id", "listed")
        )


class PerMatchView:
    """A materialized view computed from each match's versions, together with the version log.

    New versions, including late-arriving ones, trigger recomputation for the affected matches only.
    """

    def __init__(
        self,
        version_log: BatchLog,
        view: KeyedTable,
        compute_view: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._versions = version_log
        self._view = view
        self._compute = compute_view

    def load_listing(self, listing_df: DataFrame) -> None:
        """Load the listed matches as the initial versions, unless the view is already initialized."""
        if self._view.next_batch() == 0:
            self._versions.write(0, listing_to_versions(listing_df))
            with scratch_scope(self._view.spark):
                self._view.write(0, self._compute(self._versions.read_batch(0)))

    def add(self, versions_df: DataFrame) -> None:
        """Append new versions to the log and recompute the view for the affected matches."""
        batch_id = self._view.next_batch()
        with scratch_scope(self._view.spark):
            logged_df = materialize(
                self._versions.read(
                    before=batch_id, matching=versions_df.select(MATCH_KEY_COLUMNS)
                )
            )
            new_df = (
                versions_df.select(self._versions.columns)
                .distinct()
                .join(logged_df, "update_id", "left_anti")
            )
            self._versions.write(batch_id, new_df)
            added_df = self._versions.read_batch(batch_id)
            affected_df = materialize_distinct_keys(added_df, MATCH_KEY_COLUMNS)
            updated_df = self._compute(
                logged_df.join(affected_df, MATCH_KEY_COLUMNS, "left_semi").unionByName(
                    added_df
                )
            )
            self._view.replace(
                batch_id,
                self._view.read(before=batch_id, matching=affected_df),
                updated_df,
            )

    def read(self) -> DataFrame:
        """Return the current contents of the view."""
        return self._view.read()


class MatchHistory(PerMatchView):
    """SCD Type 2 history of each match: one row per state, with its validity period."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        version_schema = f"match_id bigint, last_updated timestamp_ntz, update_id bigint, {MATCH_STATE_SCHEMA}"
        period_schema = (
            f"match_id bigint, version_no int, {MATCH_STATE_SCHEMA}, "
            "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
        )
        super().__init__(
            BatchLog(
                spark, f"{path}/versions", version_schema, bucket_by=MATCH_KEY_COLUMNS
            ),
            KeyedTable(
                spark,
                f"{path}/periods",
                period_schema,
                ["match_id", "version_no"],
                bucket_by=MATCH_KEY_COLUMNS,
            ),
            state_periods,
        )


class StandingsStore:
    """Standings for every league, and the underlying matches. ``refreshed`` flags leagues affected by updates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        aliases_df: DataFrame,
        rules: Rules = STANDARD_RULES,
    ) -> None:
        totals_schema = ", ".join(f"{name} bigint" for name in TOTAL_COLUMNS)
        schema = f"competition string, season int, team string, {totals_schema}, position int, refreshed boolean"
        self._spark = spark
        self._aliases = aliases_df
        self._rules = rules
        self._matches = MatchStore(spark, f"{path}/matches")
        self._tables = KeyedTable(
            spark, f"{path}/standings", schema, TEAM_KEY, bucket_by=LEAGUE_KEY
        )

    def load_listing(self, listing_df: DataFrame) -> None:
        """Write the listing and its standings, unless the store is already initialized."""
        if self._tables.next_batch() == 0:
            self._matches.load_listing(listing_df)
            with scratch_scope(self._spark):
                self._tables.write(
                    0, self._ranked(self._totals(listing_df), refreshed=False)
                )

    def refresh(self, updates_df: DataFrame) -> None:
        """Merge updates and fully recompute every league that contains any version of an updated match."""
        with scratch_scope(self._spark):
            batch_id, comparison_df = self._merge(updates_df)
            old_leagues_df = (
                comparison_df.select("stored.*").select(LEAGUE_KEY).dropna()
            )
            affected_df = materialize_distinct_keys(
                updates_df.select(LEAGUE_KEY).unionByName(old_leagues_df), LEAGUE_KEY
            )
            seasons = [
                row.season for row in affected_df.select("season").distinct().collect()
            ]
            matches_df = self._matches.table.read(before=batch_id + 1).filter(
                F.col("season").isin(seasons)
            )
            ranked_df = self._ranked(
                self._totals(matches_df.join(affected_df, LEAGUE_KEY, "left_semi")),
                refreshed=True,
            )
            self._tables.replace(
                batch_id,
                self._tables.read(before=batch_id, matching=affected_df),
                ranked_df,
            )

    def adjust(self, updates_df: DataFrame) -> None:
        """Merge updates and apply them to the standings as deltas: subtract superseded results and add new ones.

        No other matches are read, which suits small, frequent batches. Assumes the aliases have not changed.
        """
        with scratch_scope(self._spark):
            batch_id, comparison_df = self._merge(updates_df)
            version_by_sign = F.create_map(F.lit(1), "update", F.lit(-1), "stored")
            versions_df = comparison_df.filter("wins").select(
                F.explode(version_by_sign).alias("sign", "version")
            )
            totals_df = self._totals(versions_df.select("sign", "version.*"), "sign")
            deltas_df = materialize(
                totals_df.select(
                    *TEAM_KEY,
                    *((F.col(c) * F.col("sign")).alias(c) for c in TOTAL_COLUMNS),
                )
            )
            before_df = materialize(
                self._tables.read(
                    before=batch_id, matching=deltas_df.select(LEAGUE_KEY)
                )
            )
            by_team = (
                before_df.select(deltas_df.columns)
                .unionByName(deltas_df)
                .groupBy(TEAM_KEY)
            )
            after_df = by_team.agg(
                *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
            ).filter(F.col("played") > 0)
            self._tables.replace(
                batch_id, before_df, self._ranked(after_df, refreshed=True)
            )

    def read(self) -> DataFrame:
        """Return the current standings."""
        return self._tables.read()

    def read_listed(self) -> DataFrame:
        """Return the initial standings from the listing, before any updates."""
        return self._tables.read(before=1)

    def _merge(self, updates_df: DataFrame) -> tuple[int, DataFrame]:
        batch_id = self._tables.next_batch()
        comparison_df = materialize(self._matches.compare(updates_df, batch_id))
        self._matches.commit(comparison_df, batch_id)
        return batch_id, comparison_df

    def _totals(self, matches_df: DataFrame, *extra_keys: str) -> DataFrame:
        team_games_df = team_games(
            with_canonical_names(matches_df, self._aliases), self._rules
        )
        return aggregate_totals(team_games_df, [*TEAM_KEY, *extra_keys])

    @staticmethod
    def _ranked(totals_df: DataFrame, refreshed: bool) -> DataFrame:
        return with_positions(totals_df, position=BY_GOAL_DIFF).withColumn(
            "refreshed", F.lit(refreshed)
        )
