"""Upcoming fixtures, schedule strength, title race status, and rest and congestion metrics per team."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import sum_or_zero
from touchline.functions.dates import seconds_between
from touchline.functions.display import fixture_label
from touchline.operators.groups import (
    GroupedRows,
    first_row_per_group,
    latest,
    tail,
    running_count,
)
from touchline.operators.matches import (
    fixtures,
    has_final_score,
    has_two_teams,
    is_scheduled,
    explode_sides,
    team_games,
    team_rows,
    with_pair_key,
)
from touchline.rules import LEAGUE_KEY, MATCH_ORDER, STANDARD_RULES, TEAM_KEY, Rules
from touchline.storage.scratch import materialize_if_needed

NEXT_FIXTURE_COUNT = 5
CONGESTION_DAYS = 14


def next_fixtures(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return each team's earliest scheduled match per league, even if its kickoff is in the past."""
    upcoming = explode_sides(fixtures(matches, rules)).select(
        *TEAM_KEY, "match_id", "kickoff", "matchday", "venue", "opponent"
    )
    earliest = first_row_per_group(
        upcoming, TEAM_KEY, [F.asc_nulls_last(name) for name in MATCH_ORDER]
    )
    return earliest.withColumn("label", fixture_label("opponent", "venue"))


def schedule_strength(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute the mean points per game of each team's upcoming opponents, ignoring those that have not played."""
    opponent_strengths = (
        team_games(matches, rules)
        .groupBy(*LEAGUE_KEY, F.col("team").alias("opponent"))
        .agg(F.avg("points").alias("strength"))
    )
    upcoming = (
        GroupedRows.of(
            explode_sides(fixtures(matches, rules)).select(
                *TEAM_KEY, *MATCH_ORDER, "venue", "opponent"
            ),
            TEAM_KEY,
        )
        .transform(
            lambda df: df.join(opponent_strengths, [*LEAGUE_KEY, "opponent"], "left")
        )
        .numbered("fixture_no", MATCH_ORDER)
    )
    return upcoming.rows.groupBy(TEAM_KEY).agg(
        F.count("*").alias("fixtures"),
        F.count_if(F.col("venue") == "H").alias("home_fixtures"),
        F.avg("strength").alias("opponent_strength"),
        F.avg(
            F.when(F.col("fixture_no") <= NEXT_FIXTURE_COUNT, F.col("strength"))
        ).alias("next_five_strength"),
    )


def title_race(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute each team's best and worst possible final position, ignoring tie-breaks and fixture pairings.

    Uses a sweep line to avoid comparing teams pairwise. Each team is exploded into a lower bound (current points)
    and an upper bound (maximum points), and one descending pass per league counts the bounds ranked above each.
    """
    is_pending = ~F.col("status").isin(
        *rules.finished_statuses, *rules.called_off_statuses
    )
    team_matches = team_rows(
        matches.filter(has_two_teams() & (has_final_score(rules) | is_pending)), rules
    )
    totals = team_matches.groupBy(TEAM_KEY).agg(
        sum_or_zero(F.when(~is_pending, F.col("points"))).alias("points"),
        F.count_if(is_pending).alias("remaining"),
    )
    totals = materialize_if_needed(totals).withColumn(
        "max_points", F.col("points") + F.col("remaining") * rules.win_points
    )

    is_ceiling = F.col("is_ceiling")
    points_bound = F.when(is_ceiling, F.col("max_points")).otherwise(F.col("points"))
    bounds = GroupedRows.of(
        totals.withColumn("is_ceiling", F.explode(F.lit([True, False]))), LEAGUE_KEY
    ).before(
        [points_bound.desc(), is_ceiling.desc(), "team"],
        floors_above=running_count(~is_ceiling),
        ceilings_above=running_count(is_ceiling),
    )
    positions = bounds.rows.groupBy(totals.columns).agg(
        F.max(F.when(is_ceiling, F.col("floors_above") + 1))
        .cast("int")
        .alias("best_place"),
        F.max(F.when(~is_ceiling, F.col("ceilings_above")))
        .cast("int")
        .alias("worst_place"),
    )
    title_status = (
        F.when(F.col("worst_place") == 1, "won")
        .when(F.col("best_place") > 1, "lost")
        .otherwise("open")
    )
    return positions.withColumn("title", title_status)


def _history_order() -> list[str]:
    """Return chronological sort keys that put fixtures before finished games with the same kickoff."""
    return ["kickoff", "is_game", "match_id"]


def _form_before_fixtures(timeline: DataFrame, rules: Rules) -> DataFrame:
    team_matches = team_rows(timeline, rules).select(
        "team", "venue", "result", *_history_order()
    )
    # The first pass sorts finished games ahead of fixtures, so a game's form window contains no fixtures.
    history = (
        GroupedRows.of(team_matches, ["team"])
        .through(
            [F.desc("is_game"), *MATCH_ORDER],
            form_after=tail("result", rules.form_games),
        )
        .before(
            _history_order(), form=latest(F.when(F.col("is_game"), F.col("form_after")))
        )
    )

    def get_form(venue: str) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("venue") == venue, F.col("form"))), F.lit("")
        )

    grouped_fixtures = history.rows.filter(~F.col("is_game")).groupBy("match_id")
    return grouped_fixtures.agg(
        get_form("H").alias("home_form"), get_form("A").alias("away_form")
    )


def _meetings_before_fixtures(timeline: DataFrame) -> DataFrame:
    is_game = F.col("is_game")
    is_team_a_home = F.col("home_team") == F.col("team_a")
    team_a_margin = (F.col("home_goals") - F.col("away_goals")) * F.when(
        is_team_a_home, 1
    ).otherwise(-1)
    history = GroupedRows.of(with_pair_key(timeline), ["team_a", "team_b"]).before(
        _history_order(),
        meetings=running_count(is_game),
        a_wins=running_count(is_game & (team_a_margin > 0)),
        b_wins=running_count(is_game & (team_a_margin < 0)),
        last_meeting_id=latest(F.when(is_game, F.col("match_id"))),
    )
    return history.rows.filter(~is_game).withColumns(
        {
            "home_team_wins": F.when(is_team_a_home, F.col("a_wins")).otherwise(
                F.col("b_wins")
            ),
            "away_team_wins": F.when(is_team_a_home, F.col("b_wins")).otherwise(
                F.col("a_wins")
            ),
        }
    )


def fixture_previews(matches: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return both teams' form and head-to-head record before each fixture, across all competitions.

    Uses running aggregates over a combined timeline of games and fixtures to avoid joining each fixture to
    every earlier game.
    """
    eligible_matches = matches.filter(
        has_two_teams() & (has_final_score(rules) | is_scheduled(rules))
    )
    match_columns = ["home_team", "away_team", "home_goals", "away_goals"]
    timeline = materialize_if_needed(
        eligible_matches.select(
            *MATCH_ORDER, *match_columns, has_final_score(rules).alias("is_game")
        )
    )
    previews = _meetings_before_fixtures(timeline).join(
        _form_before_fixtures(timeline, rules), "match_id"
    )
    head_to_head_columns = [
        "meetings",
        "home_team_wins",
        "away_team_wins",
        "last_meeting_id",
    ]
    return previews.select(
        "match_id",
        "home_team",
        "away_team",
        "home_form",
        "away_form",
        *head_to_head_columns
    )


def rest_and_congestion(team_games: DataFrame) -> DataFrame:
    """Compute both teams' rest hours before each game, and the team's game count in the preceding 14 days.

    Each game emits an entry event at kickoff and an exit event 14 days later, so the sliding window count is
    the running count of entries minus the running count of exits.
    """
    is_entry = F.col("enters")
    kickoff = F.col("kickoff")
    event_time = F.when(is_entry, kickoff).otherwise(
        kickoff + F.make_dt_interval(F.lit(CONGESTION_DAYS))
    )
    event_order = ["moment", is_entry.desc(), "match_id"]
    events = team_games.select(
        "team", *MATCH_ORDER, F.explode(F.lit([True, False])).alias("enters")
    )
    is_new_kickoff = is_entry & (F.col("previous_kickoff") < kickoff)
    timeline = (
        GroupedRows.of(events.withColumn("moment", event_time), ["team"])
        .before(
            event_order,
            entered=running_count(is_entry),
            left=running_count(~is_entry),
            previous_kickoff=latest(F.when(is_entry, kickoff)),
        )
        .through(
            event_order,
            entered_earlier=latest(F.when(is_new_kickoff, F.col("entered"))),
        )
    )
    rest_metrics = timeline.rows.filter(is_entry).select(
        "match_id",
        "team",
        "kickoff",
        F.floor(seconds_between("previous_kickoff", kickoff) / 3600).alias(
            "rest_hours"
        ),
        (F.zeroifnull("entered_earlier") - F.col("left")).alias("games_prior_14_days"),
    )
    match_window = Window.partitionBy("match_id").orderBy("team")
    opponent_rest = F.coalesce(
        F.lag("rest_hours").over(match_window), F.lead("rest_hours").over(match_window)
    )
    return rest_metrics.select(
        "match_id",
        "team",
        "kickoff",
        "rest_hours",
        opponent_rest.alias("opponent_rest_hours"),
        "games_prior_14_days",
    )
