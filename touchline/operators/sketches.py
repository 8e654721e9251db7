"""Approximate aggregations using fixed-size sketches that can be stored and merged."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.feed import deduplicate_deliveries, lag_seconds

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
LAG_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def season_sketches(listing: DataFrame) -> DataFrame:
    """Compute the match count and HyperLogLog sketches of teams and home-away pairings for each season."""

    def build_sketch(*columns: str) -> Column:
        all_non_null = reduce(Column.__and__, map(F.isnotnull, columns))
        return F.hll_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), HLL_LG_CONFIG_K
        )

    return listing.groupBy("season").agg(
        F.count("*").alias("match_count"),
        F.hll_union(build_sketch("home_team"), build_sketch("away_team")).alias(
            "teams"
        ),
        build_sketch("home_team", "away_team").alias("pairings"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct teams and pairings per season and overall (``all``) from the output of `season_sketches`."""
    estimates = sketches.rollup("season").agg(
        F.sum("match_count").alias("match_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("teams", "pairings")
        ),
    )
    period = F.coalesce(F.col("season").cast("string"), F.lit("all"))
    return estimates.select(period.alias("period"), "match_count", "teams", "pairings")


def lag_percentiles(updates: DataFrame) -> DataFrame:
    """Estimate delivery lag percentiles per competition, plus an overall row with a null competition."""
    quantiles = F.percentile_approx(
        "lag", list(LAG_QUANTILES.values()), PERCENTILE_ACCURACY
    )
    deliveries = deduplicate_deliveries(
        updates, "competition", lag_seconds().alias("lag")
    )
    return deliveries.rollup("competition").agg(
        F.count("*").alias("updates"),
        *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        F.max("lag").alias("max_lag"),
    )
