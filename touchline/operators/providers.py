"""Reconcile the listing with providers that use their own league ids and team names.

*Results* are rows with a ``provider``, its ``league_id``, a ``season``, two team names and the `RESULT_COLUMNS`.
*Links* map a provider's ids and names to the listing's. To avoid a many-to-many join between result sets, each
result is matched by an equi-join on each of a small number of candidate dates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import parse_timestamp_ntz
from touchline.functions.results import scoreline
from touchline.operators.fetches import get_latest_responses
from touchline.operators.matches import has_final_score
from touchline.rules import LEAGUE_KEY, STANDARD_RULES, Rules
from touchline.storage.scratch import (
    materialize,
    materialize_if_needed,
    materialize_distinct_keys,
)

PAIRING_KEY = [*LEAGUE_KEY, "home_team", "away_team"]
RESULT_COLUMNS = ["match_id", "date", "score"]
MAX_DAYS_APART = 3


def fixture_results(responses: DataFrame) -> DataFrame:
    """Extract finished matches from the latest non-empty response for each league and season."""
    latest = get_latest_responses(
        responses.filter(F.array_size("elements") > 0), ["league_id", "season"]
    )
    finished = latest.select("league_id", "season", F.inline("elements")).filter(
        F.col("fixture.status.short") == "FT"
    )
    return finished.select(
        F.lit("fixture").alias("provider"),
        "league_id",
        "season",
        F.col("teams.home.name").alias("home_name"),
        F.col("teams.away.name").alias("away_name"),
        F.col("fixture.id").alias("match_id"),
        parse_timestamp_ntz("fixture.date").cast("date").alias("date"),
        scoreline("goals.home", "goals.away").alias("score"),
    ).dropna(subset="score")


def catalogue_results(catalogue_matches: DataFrame) -> DataFrame:
    """Return the deduplicated catalogue matches that have a score."""
    results = catalogue_matches.distinct().select(
        F.lit("catalogue").alias("provider"),
        "league_id",
        "season",
        F.col("home_team").alias("home_name"),
        F.col("away_team").alias("away_name"),
        "match_id",
        F.col("match_date").alias("date"),
        scoreline("home_score", "away_score").alias("score"),
    )
    return results.dropna(subset="score")


def _latest_mappings(links: DataFrame, source_col: str, target_col: str) -> DataFrame:
    valid_links = links.dropna(subset=[source_col, target_col])
    return materialize(
        valid_links.groupBy("provider", source_col).agg(
            F.max_by(target_col, "link_id").alias(target_col)
        )
    )


def map_provider_names(results: DataFrame, links: DataFrame) -> DataFrame:
    """Add the listing's ``competition``, ``home_team`` and ``away_team`` from the latest links, or null if unmapped."""
    results = results.join(
        _latest_mappings(links, "league_id", "competition"),
        ["provider", "league_id"],
        "left",
    )
    team_mappings = _latest_mappings(links, "provider_team", "team")
    for source_col, target_col in (
        ("home_name", "home_team"),
        ("away_name", "away_team"),
    ):
        results = results.join(
            team_mappings.toDF("provider", source_col, target_col),
            ["provider", source_col],
            "left",
        )
    return results


def find_missing_mappings(results: DataFrame) -> DataFrame:
    """Count occurrences of each unmapped ``league`` id and ``team`` name in the output of `map_provider_names`."""

    def build_entry(kind: str, source_col: str, target_col: str) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.when(F.isnull(target_col), F.col(source_col).cast("string")).alias(
                "name"
            ),
        )

    team_entries = (
        build_entry("team", f"{side}_name", f"{side}_team") for side in ("home", "away")
    )
    entries = results.select(
        "provider",
        F.inline(
            F.array(build_entry("league", "league_id", "competition"), *team_entries)
        ),
    )
    return (
        entries.dropna(subset="name")
        .groupBy("provider", "kind", "name")
        .agg(F.count("*").alias("occurrences"))
    )


def reconcile_results(
    results: DataFrame, matches: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return discrepancies between `map_provider_names` output and the listing, including rows missing from either.

    Each provider result is matched to the listed result with the same pairing key and the nearest date. A provider
    is only expected to cover leagues for which it has at least one result.
    """
    score = scoreline("home_goals", "away_goals").alias("score")
    result_cols = "match_id", F.col("kickoff").cast("date").alias("date"), score
    listed = materialize_if_needed(
        matches.filter(has_final_score(rules)).select(*PAIRING_KEY, *result_cols)
    )
    listed_by_day = listed.groupBy(*PAIRING_KEY, F.col("date").alias("day")).agg(
        F.min(F.struct(RESULT_COLUMNS)).alias("listed")
    )
    day_offsets = F.explode(F.sequence(F.lit(-MAX_DAYS_APART), F.lit(MAX_DAYS_APART)))
    lookup_keys = (
        results.select(*PAIRING_KEY, "date")
        .dropna()
        .distinct()
        .withColumn("shift", day_offsets)
    )
    candidates = lookup_keys.withColumn("day", F.date_add("date", "shift")).join(
        listed_by_day, [*PAIRING_KEY, "day"]
    )
    nearest = F.min_by("listed", F.struct(F.abs("shift"), "listed.match_id")).alias(
        "listed"
    )
    best_candidates = materialize(candidates.groupBy(*PAIRING_KEY, "date").agg(nearest))
    joined = results.join(best_candidates, [*PAIRING_KEY, "date"], "left")

    mismatch_type = (
        F.when(
            F.isnull("competition") | F.isnull("home_team") | F.isnull("away_team"),
            "unmapped",
        )
        .when(F.isnull("listed"), "provider_only")
        .when(F.col("score") != F.col("listed.score"), "score_differs")
        .when(F.col("date") != F.col("listed.date"), "date_differs")
    )
    classified = joined.select(
        "provider",
        mismatch_type.alias("verdict"),
        F.struct(RESULT_COLUMNS).alias("given"),
        "listed",
    )
    expected = listed.join(
        materialize_distinct_keys(results, ["provider", *LEAGUE_KEY]), LEAGUE_KEY
    )
    missing = expected.join(
        joined.select("provider", "listed.match_id"),
        ["provider", "match_id"],
        "left_anti",
    )
    missing = missing.select(
        "provider",
        F.lit("listing_only").alias("verdict"),
        F.struct(RESULT_COLUMNS).alias("listed"),
    )
    return (
        classified.dropna(subset="verdict")
        .unionByName(missing, allowMissingColumns=True)
        .select(
            "provider",
            "verdict",
            *(
                F.col("given")[name].alias(f"provider_{name}")
                for name in RESULT_COLUMNS
            ),
            *(F.col("listed")[name].alias(f"listed_{name}") for name in RESULT_COLUMNS),
        )
    )
