"""Read and parse saved JSON responses from the match and fixture providers.

A *payload* consists of the request parameters and the response ``body``. Payloads are stored either as
table rows or as individual files with the parameters URL-encoded in the filename:
``payload_id=7,league_id=39,season=2022,fetched_at=2023-02-10+06%3A00%3A00.json``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from touchline.functions.columns import flatten_struct
from touchline.functions.dates import parse_timestamp_ntz
from touchline.functions.text import parse_strict_json
from touchline.sources.files import read_files


@dataclass(frozen=True)
class Provider:
    """A provider's request and response schemas."""

    name: str
    request: str
    array_field: str
    element: str
    count_field: str | None = None


MATCH_PROVIDER = Provider(
    name="match",
    request="payload_id bigint, competition string, season int, status_filter string, fetched_at timestamp_ntz",
    array_field="matches",
    element=(
        "id bigint, utcDate string, status string, matchday int, "
        "homeTeam struct<shortName string>, awayTeam struct<shortName string>, "
        "score struct<winner string, fullTime struct<home int, away int>>"
    ),
)
FIXTURE_PROVIDER = Provider(
    name="fixture",
    request="payload_id bigint, league_id bigint, season int, fetched_at timestamp_ntz",
    array_field="response",
    element=(
        "fixture struct<id bigint, referee string, date string, venue struct<name string, city string>, "
        "status struct<short string, elapsed int>>, league struct<name string, season int, round string>, "
        "teams struct<home struct<name string>, away struct<name string>>, goals struct<home int, away int>"
    ),
    count_field="results",
)


def payloads_to_files(payloads_df: DataFrame) -> DataFrame:
    """Convert payloads to file rows (``file_path``, ``body``), with one folder per season."""
    parameters = [
        F.concat(F.lit(f"{name}="), F.url_encode(F.col(name).cast("string")))
        for name in payloads_df.columns
        if name != "body"
    ]
    file_path = F.format_string("%s/%s.json", "season", F.concat_ws(",", *parameters))
    return payloads_df.select(file_path.alias("file_path"), "body")


def files_to_payloads(files_df: DataFrame, provider: Provider) -> DataFrame:
    """Invert `payloads_to_files`. Parameters may also appear in folder names; a missing one raises an error."""

    def extract_parameter(field: StructField) -> Column:
        key_value = F.regexp_substr(
            "file_path", F.lit(rf"(?<![^/,]){field.name}=[^/,]*?(?=[/,]|\.json\z)")
        )
        value = F.try_url_decode(F.substring_index(key_value, "=", -1)).try_cast(
            field.dataType
        )
        error_message = F.concat(
            F.lit(f"no readable {field.name}=... in the path "), "file_path"
        )
        return F.coalesce(value, F.raise_error(error_message)).alias(field.name)

    return files_df.select(
        *map(extract_parameter, StructType.fromDDL(provider.request)), "body"
    )


def parse_payloads(payloads_df: DataFrame, provider: Provider) -> DataFrame:
    """Parse each payload's body into ``elements``, ``stated_count`` and a validation status (``verdict``).

    ``elements`` is null unless the body is a complete JSON object containing the provider's array field.
    """
    # Read both error fields as raw JSON strings so that an unexpected type cannot invalidate a well-formed body.
    schema = f"{provider.array_field} array<struct<{provider.element}>>, errorCode string, errors string"
    document = F.col("document")
    elements = document[provider.array_field]
    stated_count = F.array_size(elements)
    if provider.count_field:
        schema += f", {provider.count_field} int"
        stated_count = document[provider.count_field]
    validation_status = (
        F.when(~F.col("has_body"), "no_body")
        .when(document.isNull(), "not_json")
        .when(
            document["errorCode"].isNotNull()
            | (F.json_array_length(document["errors"]) > 0),
            "refused",
        )
        .when(elements.isNull(), "no_array")
        .when(~stated_count.eqNullSafe(F.array_size(elements)), "count_mismatch")
        .when(F.array_size(elements) == 0, "empty")
        .otherwise("ok")
    )
    request_columns = [name for name in payloads_df.columns if name != "body"]
    parsed_df = payloads_df.select(
        *request_columns,
        (F.zeroifnull(F.octet_length("body")) > 0).alias("has_body"),
        F.explode_outer(parse_strict_json("body", schema)).alias("document"),
    )
    return parsed_df.select(
        *request_columns,
        validation_status.alias("verdict"),
        stated_count.alias("stated_count"),
        elements.alias("elements"),
    )


def read_responses(spark: SparkSession, folder: str, provider: Provider) -> DataFrame:
    """Read the JSON payload files under a folder and parse them with `parse_payloads`."""
    return parse_payloads(
        files_to_payloads(read_files(spark, folder, "json"), provider), provider
    )


def usable(responses_df: DataFrame) -> DataFrame:
    """Return responses that contain the provider's array field, even if it is empty."""
    return responses_df.filter(F.col("elements").isNotNull())


def unusable(responses_df: DataFrame) -> DataFrame:
    """Return the request parameters and ``verdict`` of each response that `usable` filters out."""
    return responses_df.filter(F.col("elements").isNull()).drop(
        "elements", "stated_count"
    )


def _explode_elements(
    responses_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    return responses_df.select(
        *passthrough_columns, F.posexplode("elements").alias("element_no", "element")
    )


def flatten_matches(
    responses_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Flatten match provider responses to one row per match, with ``passthrough_columns`` first."""
    return _explode_elements(responses_df, passthrough_columns).select(
        *passthrough_columns,
        "element_no",
        F.col("element.id").alias("match_id"),
        parse_timestamp_ntz("element.utcDate").alias("kickoff"),
        "element.status",
        "element.matchday",
        F.col("element.homeTeam.shortName").alias("home_team"),
        F.col("element.awayTeam.shortName").alias("away_team"),
        "element.score.winner",
        F.col("element.score.fullTime.home").alias("home_goals"),
        F.col("element.score.fullTime.away").alias("away_goals"),
    )


def flatten_fixtures(responses_df: DataFrame) -> DataFrame:
    """Flatten fixture provider responses to one row per fixture, with its leaf fields and the reported result count."""
    elements_df = _explode_elements(
        responses_df, ["payload_id", "league_id", "stated_count"]
    )
    return elements_df.select(
        "payload_id",
        "league_id",
        "element_no",
        F.col("stated_count").alias("results"),
        *flatten_struct(F.col("element"), elements_df.schema["element"].dataType),
    )
