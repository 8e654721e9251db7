"""Queries over the catalogue provider's competitions and matches."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import catalogue
from touchline.sources.tables import read_table


def catalogue_unique_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue's competitions, keeping the first entry for each."""
    return catalogue.unique_competitions(
        read_table(spark, data_dir, "catalogue_entries")
    )


def catalogue_latest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent matches of each competition season in the catalogue."""
    return catalogue.latest_matches(
        read_table(spark, data_dir, "catalogue_matches"),
        read_table(spark, data_dir, "catalogue_entries"),
    )
