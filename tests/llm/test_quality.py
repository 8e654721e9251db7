import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    documents,
    make_df,
    make_edge_case_rows,
    prose,
    split,
)
from touchline.llm.quality import (
    QualityRule,
    evaluate_quality,
    log_binomial_tail,
    compute_document_metrics,
    select_cutoffs,
    compute_text_metrics,
)

LABEL_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
SYMBOL_RULES = [QualityRule("symbols", "n_symbols", (0.5, 2.5, 8.5), allowance=0.05)]


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def make_labelled_documents(spark, groups: list[tuple[str | None, int, int, int]]):
    """Build document and label DataFrames from ``(stratum, quality, symbols per document, document count)`` groups."""
    specs = [group[:3] for group in groups for _ in range(group[3])]
    rows = [
        (n, prose(n, 60) + "#" * n_symbols, stratum)
        for n, (stratum, _, n_symbols) in enumerate(specs)
    ]
    return documents(spark, rows), make_df(
        spark, [(n, spec[1]) for n, spec in enumerate(specs)], LABEL_SCHEMA
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        *((20 + n, prose(n, 2 * n, "ab")) for n in range(50)),
        (99, "a a a a\r\nb\n \n \nb\nb\r"),
    ]
    labels_df = make_df(spark, [(6, 1), (6, 0), (None, 1), (7, None)], LABEL_SCHEMA)
    expected = [reference_metrics(*row[:2]) for row in rows]
    result_df = evaluate_quality(documents(spark, rows), labels_df).select(
        *BASE_COLUMNS, "kept"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, not row[-1]) for row in expected
    )


def test_binomial_tail_matches_exact_cdf(spark):
    cases = [(0, 59, 0.05), (3, 200, 0.05), (40, 1000, 0.05), (0, 1, 0.5)]
    log_tail = log_binomial_tail(F.col("k"), F.col("n"), F.col("p"))
    cases_df = make_df(
        spark, [*cases, (4900, 100_000, 0.05)], "k long, n long, p double"
    )
    *actual, large_n_row = cases_df.select(F.exp(log_tail)).collect()
    expected = [
        sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        for k, n, p in cases
    ]
    assert [row[0] for row in actual] == pytest.approx(expected, rel=1e-9)
    assert large_n_row[0] == pytest.approx(0.0742, abs=0.001)


def test_selects_holdout_validated_cutoff_per_stratum(spark):
    # With three strata, 0.95 ** n must fall below 0.05 / 3, which requires 80 good documents (59 for one stratum).
    docs_df, labels_df = make_labelled_documents(
        spark,
        [
            *[("prose", 1, 0, 80), ("prose", 0, 2, 20), ("prose", 0, 9, 5)],
            *[(None, 1, 0, 90), (None, 1, 2, 10), (None, 0, 2, 20), (None, 0, 9, 5)],
            *[("few", 1, 0, 79), ("few", 0, 9, 5)],
        ],
    )
    cutoffs_df = select_cutoffs(
        compute_document_metrics(docs_df.union(docs_df)),
        labels_df.union(labels_df),
        SYMBOL_RULES,
    )
    selected_df = cutoffs_df.select("stratum", "cutoff", "good", "bad_rejected")
    assert to_multiset(selected_df) == to_multiset(
        [("prose", 0.5, 80, 25), (None, 2.5, 100, 5)]
    )
    rejected_df = evaluate_quality(docs_df, labels_df, rules=SYMBOL_RULES).where(
        ~F.col("kept")
    )
    failures_df = rejected_df.select("stratum", F.explode("failed_rules"))
    assert to_multiset(failures_df) == {("prose", "symbols"): 25, (None, "symbols"): 5}


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark):
    plan = (
        documents(spark, make_edge_case_rows(10))
        .select(compute_text_metrics(F.col("text")))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", plan.toString())


def test_empty_input(spark):
    assert (
        evaluate_quality(
            documents(spark, []), make_df(spark, [], LABEL_SCHEMA)
        ).collect()
        == []
    )
