"""Streaming ingestion of the match provider's response files."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.rules import LEAGUE_KEY
from touchline.session import temporary_setting
from touchline.sources.files import TRIGGER_BYTES, find_empty_files, stream_files
from touchline.sources.responses import (
    MATCH_PROVIDER,
    flatten_matches,
    parse_payloads,
    files_to_payloads,
    unusable,
)
from touchline.storage.batches import BatchLog, KeyedTable
from touchline.storage.folders import Folder
from touchline.storage.scratch import materialize, scratch_scope
from touchline.storage.sizes import get_shuffle_partitions
from touchline.streaming.job import BROADCAST_THRESHOLD_BYTES, MicroBatchJob

MATCH_KEY = [*LEAGUE_KEY, "match_id"]
OBSERVATION_ORDER = ["last_seen", "payload_id", "element_no"]
MATCH_DETAILS = [
    "kickoff",
    "status",
    "matchday",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
]
PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"


@contextmanager
def _tune_for_small_files(spark: SparkSession, folder: str) -> Iterator[None]:
    """Reduce small-file overhead. By default, Spark runs one listing task per new file and one read task per 32."""
    settings = {
        "spark.sql.files.openCostInBytes": "64k",
        f"{PARTITION_DISCOVERY_PREFIX}.parallelism": get_shuffle_partitions(spark),
    }
    if Folder(spark, folder).address[0].startswith("file:"):
        # The stream just listed these files. On local disk, relisting on the driver is cheaper than parallel listing.
        settings[f"{PARTITION_DISCOVERY_PREFIX}.threshold"] = 2**31 - 1
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(temporary_setting(spark, name, str(value)))
        yield


class PayloadIngest(MicroBatchJob):
    """Upsert the latest state of each match from a `stream_files` stream of provider responses.

    A match that is missing from later responses keeps its last known state.
    """

    MATCH = (
        "competition string, season int, match_id bigint, kickoff timestamp_ntz, status string, matchday int, "
        "home_team string, away_team string, home_goals int, away_goals int, first_seen timestamp_ntz, "
        "last_seen timestamp_ntz, payload_id bigint, element_no int"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._matches = KeyedTable(
            spark,
            f"{folder}/matches",
            self.MATCH,
            MATCH_KEY,
            bucket_by=LEAGUE_KEY,
            broadcast_bytes=BROADCAST_THRESHOLD_BYTES,
        )
        quarantine_schema = f"{MATCH_PROVIDER.request}, verdict string"
        self._quarantine = BatchLog(
            spark, f"{folder}/quarantine", quarantine_schema, bucket_by=["payload_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_payloads(files_to_payloads(stream, MATCH_PROVIDER), MATCH_PROVIDER)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._set_aside(batch_df)
        matches = flatten_matches(
            batch_df, [*LEAGUE_KEY, "payload_id", "fetched_at"]
        ).dropna(subset="match_id")
        observations = matches.withColumns(
            {"first_seen": F.col("fetched_at"), "last_seen": F.col("fetched_at")}
        )
        existing = self._matches.read(
            before=batch_id, matching=observations.select(MATCH_KEY)
        )
        by_match = existing.unionByName(observations.select(existing.columns)).groupBy(
            MATCH_KEY
        )
        latest = by_match.agg(
            F.min("first_seen").alias("first_seen"),
            F.max(F.struct(*OBSERVATION_ORDER, *MATCH_DETAILS)).alias("last"),
        )
        self._matches.write(batch_id, latest.select(*MATCH_KEY, "first_seen", "last.*"))

    def catch_up(
        self, responses_folder: str, trigger_bytes: int = TRIGGER_BYTES
    ) -> None:
        """Process the folder's new files and stop. Also quarantine empty files, which the streaming source skips."""
        with _tune_for_small_files(self.spark, responses_folder):
            self.start(
                stream_files(self.spark, responses_folder, "json", trigger_bytes)
            ).awaitTermination()
        with scratch_scope(self.spark):
            self._set_aside(
                materialize(
                    self.prepare(find_empty_files(self.spark, responses_folder, "json"))
                )
            )

    def read(self) -> DataFrame:
        return self._matches.read().drop("payload_id", "element_no")

    def quarantined(self) -> DataFrame:
        """Return the request metadata and validation verdict of each quarantined response."""
        return self._quarantine.read()

    def _set_aside(self, responses: DataFrame) -> None:
        invalid = unusable(responses)
        existing = self._quarantine.read(matching=invalid.select("payload_id"))
        self._quarantine.write(
            self._quarantine.next_batch(),
            invalid.join(existing, "payload_id", "left_anti"),
        )
