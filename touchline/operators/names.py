"""Joins against manually maintained lookup tables: aliases, logos, focus teams and division names.

Each lookup table has one row per key. The tables grow with the number of teams, so no broadcast hints are used:
Spark broadcasts a table while it is below the session's threshold and falls back to a shuffle join above it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.display import logo_tag


def _replace_from_lookup(df: DataFrame, col_name: str, lookup: DataFrame) -> DataFrame:
    """Replace exact matches in a column using a two-column lookup table. Unmatched values are unchanged."""
    joined = df.join(
        lookup.toDF("_from", "_to"), F.col(col_name) == F.col("_from"), "left"
    )
    return joined.withColumn(col_name, F.coalesce("_to", col_name)).drop("_from", "_to")


def with_canonical_names(
    df: DataFrame,
    aliases: DataFrame,
    columns: Sequence[str] = ("home_team", "away_team"),
) -> DataFrame:
    """Replace team aliases with canonical names. Aliases are not resolved transitively."""
    for col_name in columns:
        df = _replace_from_lookup(df, col_name, aliases.select("alias_name", "team"))
    return df


def with_division_names(df: DataFrame, division_names: DataFrame) -> DataFrame:
    """Replace each ``division`` code with its name, leaving unmapped codes unchanged."""
    return _replace_from_lookup(
        df, "division", division_names.select("division", "division_name")
    )


def with_logo_url(df: DataFrame, logos: DataFrame) -> DataFrame:
    """Add each team's ``logo_url``, or null if it has no logo."""
    return df.join(logos.select("team", "logo_url"), "team", "left")


def with_logo(df: DataFrame, logos: DataFrame) -> DataFrame:
    """Add each team's image tag as ``logo``, or null if it has no logo."""
    return (
        with_logo_url(df, logos)
        .withColumn("logo", logo_tag("logo_url"))
        .drop("logo_url")
    )


def with_focus_flag(df: DataFrame, focus_teams: DataFrame, team_col: str) -> DataFrame:
    """Add ``<team_col>_is_focus``, true where ``team_col`` holds the focus team of the row's competition.

    The team name is part of the join key, so a large competition does not become a hot key.
    """
    flag_col = f"{team_col}_is_focus"
    lookup = focus_teams.select(
        "competition", F.col("team").alias(team_col), F.lit(True).alias(flag_col)
    )
    return df.join(lookup, ["competition", team_col], "left").fillna({flag_col: False})


def team_appearances(matches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count each team's ``appearances``, home or away, grouped by ``keys``."""
    teams = matches.select(
        *keys, F.explode(F.array("home_team", "away_team")).alias("team")
    )
    return (
        teams.dropna(subset="team")
        .groupBy(*keys, "team")
        .agg(F.count("*").alias("appearances"))
    )


def logo_coverage(
    raw_matches: DataFrame, aliases: DataFrame, logos: DataFrame
) -> DataFrame:
    """Return each raw team name with the canonical name and logo that reports would show for it."""
    feed_names = team_appearances(raw_matches).withColumn("feed_name", F.col("team"))
    return with_logo(with_canonical_names(feed_names, aliases, ["team"]), logos).select(
        "feed_name",
        "team",
        (F.col("team") != F.col("feed_name")).alias("renamed"),
        "appearances",
        "logo",
    )
