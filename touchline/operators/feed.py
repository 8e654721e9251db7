"""Live feed monitoring: delivery lag, activity sessions and overdue results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import truncate_to_hour, seconds_between
from touchline.operators.groups import GroupedRows
from touchline.operators.matches import is_finished
from touchline.rules import STANDARD_RULES, Rules

LATE_AFTER_SECONDS = 3600
RESULT_DUE_HOURS = 3
SESSION_GAP_HOURS = 2


def _hours(count: int) -> Column:
    return F.make_dt_interval(hours=F.lit(count))


def lag_seconds() -> Column:
    """Return the seconds between the provider's update and its arrival. May be negative due to clock skew."""
    return seconds_between("last_updated", "received_at")


def deduplicate_deliveries(updates: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``update_id`` and the given columns, deduplicated by ``update_id``."""
    return updates.select("update_id", *columns).dropDuplicates(["update_id"])


def hourly_health(updates: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Compute total, finished and late update counts and the maximum lag per competition and event-time hour."""
    deliveries = deduplicate_deliveries(
        updates,
        "competition",
        "status",
        truncate_to_hour("last_updated").alias("window_start"),
        lag_seconds().alias("lag"),
    )
    return deliveries.groupBy("competition", "window_start").agg(
        F.count("*").alias("updates"),
        F.count_if(is_finished(rules)).alias("finished_updates"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).alias("late_updates"),
        F.max("lag").alias("max_lag_seconds"),
    )


def match_durations(updates: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Pair each match's first in-play update with the next result within `RESULT_DUE_HOURS`; ``overdue`` if none."""
    event_time = F.col("last_updated")
    started_at = F.col("started_at")
    matches = GroupedRows.of(
        updates.select("match_id", "status", event_time), ["match_id"]
    )
    events = matches.overall(
        started_at=F.min(F.when(F.col("status") == "IN_PLAY", event_time))
    ).rows
    is_timely_result = is_finished(rules) & event_time.between(
        started_at, started_at + _hours(RESULT_DUE_HOURS)
    )
    intervals = (
        events.filter(started_at.isNotNull())
        .groupBy("match_id", started_at)
        .agg(F.min(F.when(is_timely_result, event_time)).alias("finished_at"))
    )
    return intervals.withColumns(
        {
            "duration_seconds": seconds_between("started_at", "finished_at"),
            "overdue": F.isnull("finished_at"),
        }
    )


def hourly_sessions(deliveries: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Pre-aggregate deliveries per competition and hour. An hour is too short to contain a session gap."""
    partial_sessions = deliveries.groupBy(
        "competition", truncate_to_hour("last_updated").alias("hour")
    ).agg(
        F.min("last_updated").alias("first_update"),
        F.max("last_updated").alias("last_update"),
        F.count("*").alias("updates"),
        F.count_if(is_finished(rules)).alias("finished_updates"),
    )
    return partial_sessions.drop("hour")


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge hourly or previously merged sessions that overlap or are at most `SESSION_GAP_HOURS` apart."""
    # A competition has at most a few rows per hour here, so the time range bounds the window partition size.
    window = Window.partitionBy("competition").orderBy("first_update", "last_update")
    previous_end = F.max("last_update").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "opens", F.col("first_update") > previous_end + _hours(SESSION_GAP_HOURS)
    )
    sessions = flagged.withColumn("session", F.count_if("opens").over(window)).groupBy(
        "competition", "session"
    )
    return sessions.agg(
        F.min("first_update").alias("first_update"),
        F.max("last_update").alias("last_update"),
        F.sum("updates").alias("updates"),
        F.sum("finished_updates").alias("finished_updates"),
    ).drop("session")
