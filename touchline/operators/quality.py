"""Data quality checks on provider data: validation within a source and reconciliation between sources."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import parse_day_first_date
from touchline.functions.results import outcome_from_goals, scoreline, winner_from_goals
from touchline.operators.archive import to_listing_columns
from touchline.operators.matches import has_final_score, is_finished
from touchline.operators.names import with_canonical_names
from touchline.rules import LEAGUE_KEY, STANDARD_RULES, Rules
from touchline.storage.scratch import materialize_distinct_keys
from touchline.storage.sizes import get_skew_threshold

OVERDUE_AFTER_HOURS = 24
# Pairs of result sheet columns where the first count must not exceed the second.
SUBTOTAL_TOTAL_PAIRS = [
    ("hthg", "fthg"),
    ("htag", "ftag"),
    ("home_on_target", "home_shots"),
    ("away_on_target", "away_shots"),
]


def audit_listing(listing: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Count, per league, each data quality issue that would distort the standings. A match can fail several checks.

    A match is overdue if it is still scheduled or live a day after kickoff, as of the listing's latest update.
    """
    home = F.col("home_team")
    away = F.col("away_team")
    overdue_cutoff = listing.agg(
        F.max("last_updated") - F.make_dt_interval(hours=F.lit(OVERDUE_AFTER_HOURS))
    )
    is_pending = F.col("status").isin(*rules.scheduled_statuses, *rules.live_statuses)
    checks = {
        "match_count": F.lit(True),
        "finished": is_finished(rules),
        "missing_goals": is_finished(rules) & ~has_final_score(rules),
        "missing_team": home.isNull() | away.isNull(),
        "self_matches": home == away,
        "missing_matchday": F.col("matchday").isNull(),
        "winner_conflicts": is_finished(rules)
        & (F.col("winner") != winner_from_goals("home_goals", "away_goals")),
        "overdue": is_pending & (F.col("kickoff") < overdue_cutoff.scalar()),
    }
    flagged = listing.select(
        *LEAGUE_KEY, *(check.alias(name) for name, check in checks.items())
    )
    counts = flagged.groupBy(LEAGUE_KEY).agg(
        *(F.count_if(name).alias(name) for name in checks)
    )
    key_counts = (
        listing.dropna(subset=["home_team", "away_team"])
        .groupBy(*LEAGUE_KEY, "kickoff", home, away)
        .count()
    )
    duplicates = (
        key_counts.filter(F.col("count") > 1)
        .groupBy(LEAGUE_KEY)
        .agg(F.sum(F.col("count") - 1).alias("double_listed"))
    )
    *check_cols, overdue_col = checks
    return (
        counts.join(duplicates, LEAGUE_KEY, "left")
        .fillna(0)
        .select(*LEAGUE_KEY, *check_cols, "double_listed", overdue_col)
    )


def reconcile(
    listing: DataFrame,
    sheet_rows: DataFrame,
    aliases: DataFrame,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return results found only in the listing, only in the sheets, or in both with different scores.

    Only leagues present in both are compared. If a source has several results for a match, the lowest score is used.
    """
    match_key = [*LEAGUE_KEY, "match_date", "home_team", "away_team"]
    sheets = to_listing_columns(sheet_rows)
    leagues = sheets.select(*LEAGUE_KEY, F.lit(True).alias("in_sheet")).union(
        listing.select(*LEAGUE_KEY, F.lit(False))
    )
    in_both = F.min("in_sheet") != F.max("in_sheet")
    shared_leagues = materialize_distinct_keys(
        leagues.groupBy(LEAGUE_KEY).agg(in_both.alias("in_both")).filter("in_both"),
        LEAGUE_KEY,
    )

    def select_results(
        matches: DataFrame, source: str, match_date: Column
    ) -> DataFrame:
        with_date = matches.withColumn("match_date", match_date)
        return with_date.select(
            *match_key, "home_goals", "away_goals", F.lit(source).alias("source")
        ).dropna()

    def get_min_score(source: str) -> Column:
        min_score = F.min(
            F.when(F.col("source") == source, F.struct("home_goals", "away_goals"))
        )
        return scoreline(min_score["home_goals"], min_score["away_goals"]).alias(
            f"{source}_score"
        )

    feed_results = select_results(
        listing.filter(is_finished(rules)), "feed", F.col("kickoff").cast("date")
    )
    combined = feed_results.unionByName(
        select_results(sheets, "sheet", parse_day_first_date("match_date"))
    )
    normalized = with_canonical_names(
        combined.join(shared_leagues, LEAGUE_KEY, "left_semi"), aliases
    )
    scores = normalized.groupBy(match_key).agg(
        get_min_score("feed"), get_min_score("sheet")
    )
    feed_score = F.col("feed_score")
    sheet_score = F.col("sheet_score")
    mismatch_type = (
        F.when(sheet_score.isNull(), "feed_only")
        .when(feed_score.isNull(), "sheet_only")
        .otherwise("score_differs")
    )
    return scores.filter(~feed_score.eqNullSafe(sheet_score)).select(
        *match_key, mismatch_type.alias("verdict"), feed_score, sheet_score
    )


def summarise_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise row counts, season coverage and distinct home teams by source and competition."""
    labelled = [
        df.select(F.lit(name).alias("source"), *LEAGUE_KEY, "home_team")
        for name, df in sources.items()
    ]
    home_team_counts = (
        reduce(DataFrame.unionByName, labelled)
        .groupBy("source", *LEAGUE_KEY, "home_team")
        .count()
    )
    return home_team_counts.groupBy("source", "competition").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("season").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("home_team").alias("home_teams"),
    )


def _any_null(*names: str) -> Column:
    return reduce(Column.__or__, map(F.isnull, names))


def validate_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """Deduplicate sheet rows, adding a ``copies`` count and the first failed check as ``fault`` (null if valid)."""
    is_blank = reduce(
        Column.__and__,
        (F.isnull(name) for name in sheet_rows.columns if name != "season"),
    )
    exceeds_total = reduce(
        Column.__or__,
        (F.col(subtotal) > F.col(total) for subtotal, total in SUBTOTAL_TOTAL_PAIRS),
    )
    failure_reason = (
        F.when(is_blank, "blank")
        .when(_any_null("division", "home_team", "away_team"), "missing_name")
        .when(parse_day_first_date("match_date").isNull(), "bad_date")
        .when(_any_null("fthg", "ftag"), "missing_goals")
        .when(F.col("ftr") != outcome_from_goals("fthg", "ftag"), "result_mismatch")
        .when(exceeds_total, "impossible_counts")
    )
    return (
        sheet_rows.groupBy(sheet_rows.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("fault", failure_reason)
    )


def accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the valid, deduplicated rows from the output of `validate_sheet_rows`."""
    return validated.filter(F.col("fault").isNull()).drop("copies", "fault")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return every rejected input row with a ``reason``: its failed check, or ``repeat`` if it duplicates a valid row."""
    batch_size = get_skew_threshold(validated.sparkSession)
    reject_counts = validated.withColumn(
        "copies", F.col("copies") - F.col("fault").isNull().cast("int")
    )
    # Split heavily duplicated rows into batches and repartition before exploding them, to avoid skew.
    batches = reject_counts.filter(F.col("copies") > 0).withColumn(
        "copies", F.explode(F.sequence("copies", F.lit(1), F.lit(-batch_size)))
    )
    copy_numbers = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(batch_size))))
    rejected = batches.repartition(*batches.columns).withColumn("copies", copy_numbers)
    return rejected.withColumn("reason", F.coalesce("fault", F.lit("repeat"))).drop(
        "copies", "fault"
    )
