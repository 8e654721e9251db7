"""Queries over a provider's catalogue of competition seasons and their matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.groups import first_row_per_group, top_n_per_group

SEASON_KEY = ["competition_id", "season_id"]


def unique_competitions(entries: DataFrame) -> DataFrame:
    """Deduplicate by country and competition, keeping the first entry and adding the entry count as ``entries``."""
    competitions = entries.groupBy("country_name", "competition_name").agg(
        F.min_by(F.struct(*entries.columns), "entry_id").alias("first"),
        F.count("*").alias("entries"),
    )
    return competitions.select("first.*", "entries")


def with_season_names(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``competition_name`` and ``season_name`` from the season's first entry; null if it has none."""
    names = first_row_per_group(entries, SEASON_KEY, ["entry_id"]).select(
        *SEASON_KEY, "competition_name", "season_name"
    )
    return df.join(names, SEASON_KEY, "left")


def most_recent_first() -> list[Column]:
    """Return the sort order for matches by descending date and time, with nulls last."""
    return [
        F.desc_nulls_last("match_date"),
        F.desc_nulls_last("kick_off"),
        F.asc("match_id"),
    ]


def latest_matches(
    matches: DataFrame,
    entries: DataFrame,
    count: int = 20,
    competition_id: int | None = None,
    season_id: int | None = None,
) -> DataFrame:
    """Return the latest ``count`` matches per competition season, optionally filtered by competition or season."""
    for name, filter_value in zip(SEASON_KEY, (competition_id, season_id), strict=True):
        if filter_value is not None:
            matches = matches.filter(F.col(name) == filter_value)
    recent = with_season_names(
        top_n_per_group(
            matches.distinct(), SEASON_KEY, most_recent_first(), count, "recency"
        ),
        entries,
    )
    detail_columns = [name for name in matches.columns if name not in SEASON_KEY]
    return recent.select(
        *SEASON_KEY, "recency", "competition_name", "season_name", *detail_columns
    )
