"""Jobs that join manually maintained reference tables to the matches and report discrepancies for correction."""

from datetime import date

from pyspark.sql import DataFrame

from touchline.jobs.result import JobResult, count_rows_by, log_job_result
from touchline.operators import providers
from touchline.operators.deductions import (
    standings_with_deductions,
    filter_active_deductions,
)
from touchline.operators.names import with_canonical_names
from touchline.rules import STANDARD_RULES, TEAM_KEY, Rules
from touchline.sinks.tables import write_and_read_table, write_csv
from touchline.sources.responses import FIXTURE_PROVIDER, parse_payloads
from touchline.storage.scratch import cached, materialize


def apply_deductions(
    matches: DataFrame,
    deductions: DataFrame,
    aliases: DataFrame,
    as_of: date,
    output_folder: str,
    rules: Rules = STANDARD_RULES,
) -> JobResult:
    """Write official standings as of a date to ``tables``, and active deductions matching no team to ``unmatched``."""
    deductions = with_canonical_names(deductions, aliases, ["team"])
    standings = write_and_read_table(
        standings_with_deductions(matches, deductions, as_of, rules),
        f"{output_folder}/tables",
    )
    with cached(
        filter_active_deductions(deductions, as_of).join(
            standings, TEAM_KEY, "left_anti"
        )
    ) as unmatched:
        write_csv(unmatched.hint("rebalance"), f"{output_folder}/unmatched")
        return log_job_result(
            "points deductions", standings, unmatched=unmatched.count()
        )


def reconcile_providers(
    matches: DataFrame,
    fixture_payloads: DataFrame,
    catalogue_matches: DataFrame,
    mappings: DataFrame,
    output_folder: str,
    rules: Rules = STANDARD_RULES,
) -> JobResult:
    """Reconcile fixture and catalogue results against the match listing, writing discrepancies to ``disagreements``.

    Unmapped leagues and names are written to ``unlinked``, and responses with no elements to ``passed_over``.
    """
    with cached(parse_payloads(fixture_payloads, FIXTURE_PROVIDER)) as responses:
        skipped_responses = responses.filter(
            "elements IS NULL OR size(elements) = 0"
        ).drop("elements", "stated_count")
        write_csv(skipped_responses.hint("rebalance"), f"{output_folder}/passed_over")
        raw_results = providers.fixture_results(responses).unionByName(
            providers.catalogue_results(catalogue_matches)
        )
        results = materialize(providers.map_provider_names(raw_results, mappings))
    write_csv(providers.find_missing_mappings(results), f"{output_folder}/unlinked")
    report = write_and_read_table(
        providers.reconcile_results(results, matches, rules),
        f"{output_folder}/disagreements",
    )
    return log_job_result(
        "provider reconciliation", report, verdicts=count_rows_by(report, "verdict")
    )
