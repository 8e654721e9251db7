"""Quality filtering rules with per-stratum cutoffs and a statistical bound on the false rejection rate.

Each rule's candidate cutoffs are fixed in advance, so all labelled documents serve as a holdout set. A cutoff is
*certified* if an exact binomial test rejects the hypothesis that its false rejection rate exceeds the rule's allowance.
The significance level is Bonferroni-corrected across strata and rules. A rule's cutoffs are nested, so they form a
fixed-sequence test and need no further correction (Angelopoulos et al., "Learn then Test", 2021).

Only built-in Spark functions are used, and only a few numeric values per document are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    text_or_empty,
    split_on_whitespace,
)
from touchline.operators.groups import null_safe_join
from touchline.storage.scratch import materialize

LEAST_WORDS, MOST_REPEAT_PERCENT = 50, 50
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document if ``measure``, a SQL expression over `compute_text_metrics`, exceeds the selected cutoff.

    ``cutoffs`` lists the candidates. ``allowance`` is the maximum fraction of a stratum's good documents it may reject.
    """

    name: str
    measure: str
    cutoffs: Sequence[float]
    allowance: float


DEFAULT_RULES = (
    QualityRule(
        "symbols", "n_symbols / n_words", (0.01, 0.03, 0.1, 0.2, 0.5, 1, 2), 0.05
    ),
    QualityRule("capitals", "n_capitals / word_chars", (0.1, 0.2, 0.3, 0.5, 0.7), 0.01),
    QualityRule("long words", "word_chars / n_words", (6, 7, 8, 10, 12, 16, 24), 0.01),
    QualityRule(
        "short words", "n_words / word_chars", (0.22, 0.25, 0.3, 0.4, 0.5), 0.01
    ),
    QualityRule(
        "repeated lines", "n_dup_lines / n_lines", (0.1, 0.2, 0.3, 0.4, 0.5, 0.7), 0.01
    ),
    QualityRule(
        "repeated words", "n_repeat_words / n_words", (0.1, 0.2, 0.3, 0.4), 0.01
    ),
)


def _find_adjacent_duplicates(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values with a duplicate key, in ascending order. Sorting the values must make equal keys adjacent."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                [key(F.get(ordered, i + offset)) for offset in (-1, 1)]
            ),
        )

    return evaluate_once(F.sort_array(values), keep_duplicates)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting integers is much cheaper than sorting strings, so each trigram is first packed as a 32-bit hash and its
    position. Only trigrams with matching hashes are then compared as strings.
    """

    def get_trigram(i: Column) -> list[Column]:
        return [F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)]

    packed = F.transform(
        words, lambda _, i: F.shiftleft(F.xxhash64(*get_trigram(i)), 32) + i
    )
    candidates = _find_adjacent_duplicates(packed, lambda x: F.shiftright(x, 32))
    indices = F.transform(candidates, lambda x: x.bitwiseAND(2**32 - 1).cast("int"))
    trigrams = F.transform(
        indices,
        lambda i: F.struct(
            F.concat_ws(" ", *get_trigram(i)).alias("words"), i.alias("at")
        ),
    )
    repeat_starts = _find_adjacent_duplicates(
        trigrams, lambda trigram: trigram["words"]
    )["at"]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(repeat_starts, lambda i: F.array(i, i + 1, i + 2)))
        )
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts over the full text, all 0 if the text is null.

    Counts words, word characters, symbols, uppercase letters, lines containing a word, duplicates among those lines
    (excluding first occurrences), and words covered by repeated trigrams.
    """
    text = text_or_empty(text)

    def build_metrics(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": evaluate_once(words, _count_repeated_trigram_words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        F.struct(split_on_whitespace(text).alias("words"), lines.alias("lines")),
        build_metrics,
    )


def log_binomial_tail(
    max_successes: Column, trials: Column, probability: Column
) -> Column:
    """Return the exact binomial log-CDF at ``max_successes``, which must be less than ``trials``."""
    log_p_zero = trials * F.log1p(-probability)

    def add_term(acc: Column, successes: Column) -> Column:
        term, tail = acc["term"], acc["tail"]
        next_term = term + F.log(
            (trials - successes) / (successes + 1) * probability / (1 - probability)
        )
        next_tail = F.greatest(term, tail) + F.log1p(F.exp(-F.abs(term - tail)))
        return F.struct(next_term.alias("term"), next_tail.alias("tail"))

    initial = F.struct(
        log_p_zero.alias("term"), (log_p_zero - float("inf")).alias("tail")
    )
    return F.aggregate(F.sequence(F.lit(0), max_successes), initial, add_term)["tail"]


def compute_document_metrics(
    documents: DataFrame, stratum_col: str = "lang"
) -> DataFrame:
    """Materialize ``doc_id``, ``stratum``, ``text_hash``, the `compute_text_metrics` fields and ``base_failed``.

    Returns one row per document. The base rules need no labels: a text fails them if it is very short (including null
    or empty) or mostly repetition.
    """
    metrics = documents.select(
        "doc_id",
        F.col(stratum_col).alias("stratum"),
        F.xxhash64("text").alias("text_hash"),
        F.inline(F.array(compute_text_metrics(F.col("text")))),
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < LEAST_WORDS) | (
        100 * n_repeat_words > MOST_REPEAT_PERCENT * n_words
    )
    return materialize(metrics.withColumn("base_failed", failed))


def select_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    confidence: float = 0.95,
) -> DataFrame:
    """Select the best certified ``cutoff`` per ``stratum`` and ``rule``, if one is useful, with its supporting counts.

    With probability ``confidence``, no rule in any stratum rejects more than its allowance of the distinct good texts
    that pass the base rules. ``labels`` has ``doc_id`` and ``quality`` (0 means bad, null means unlabelled). Texts are
    deduplicated and count as good if any of their labels is good. The selected cutoff maximizes bad rejections minus
    good rejections, with ties broken by fewest good rejections and then by the strictest cutoff. Null is treated as a
    regular stratum.
    """
    if not (
        0 < confidence < 1 and rules and all(0 < rule.allowance < 1 for rule in rules)
    ):
        raise ValueError(
            "there must be rules, and confidence and allowances must be between 0 and 1"
        )
    any_good = F.max(F.col("quality").cast("boolean")).alias("good")
    doc_labels = labels.dropna(subset="quality").groupBy("doc_id").agg(any_good)
    values = F.array(*(F.expr(rule.measure).cast("double") for rule in rules))
    holdout = metrics.filter(~F.col("base_failed")).join(
        materialize(doc_labels), "doc_id"
    )
    holdout = holdout.groupBy("stratum", "text_hash").agg(
        F.max("good").alias("good"), F.max(values).alias("values")
    )

    candidates = F.array(
        *(
            F.struct(
                F.lit(rule.name).alias("rule"),
                F.lit(float(rule.allowance)).alias("allowance"),
                F.lit(float(cutoff)).alias("cutoff"),
                (F.col("values")[rule_index] > cutoff).alias("rejected"),
            )
            for rule_index, rule in enumerate(rules)
            for cutoff in rule.cutoffs
        )
    )
    good, rejected = F.col("good"), F.col("rejected")
    counts = materialize(
        holdout.select("stratum", "good", F.inline(candidates))
        .groupBy("stratum", "rule", "allowance", "cutoff")
        .agg(
            F.count_if(good).alias("good"),
            F.count_if(good & rejected).alias("good_rejected"),
            F.count_if(~good & rejected).alias("bad_rejected"),
        )
    )
    alpha = (1 - confidence) / (
        len(rules) * max(1, counts.select("stratum").distinct().count())
    )
    good_rejected = F.col("good_rejected")
    bad_rejected = F.col("bad_rejected")
    max_rate = F.col("allowance")
    p_value = F.when(
        good_rejected < max_rate * good,
        F.exp(log_binomial_tail(good_rejected, good, max_rate)),
    ).otherwise(1.0)
    certified = counts.withColumn("p_value", p_value).filter(
        (F.col("p_value") <= alpha) & (bad_rejected > good_rejected)
    )
    cutoff_stats = F.struct(
        "cutoff", "good", "good_rejected", "bad_rejected", "p_value"
    )
    best = F.min_by(
        cutoff_stats, F.struct(good_rejected - bad_rejected, good_rejected, "cutoff")
    )
    return (
        certified.groupBy("stratum", "rule")
        .agg(best.alias("best"))
        .select("stratum", "rule", "best.*")
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Add the ``kept`` and ``failed_rules`` columns. A rule is skipped in strata where it has no cutoff."""
    by_stratum = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    )
    joined = null_safe_join(
        metrics, materialize(by_stratum.toDF("stratum", "cutoffs")), ["stratum"], "left"
    )
    passed = ~F.col("base_failed")
    failures = (
        F.when(passed & (F.expr(rule.measure) > F.col("cutoffs")[rule.name]), rule.name)
        for rule in rules
    )
    failed_rules = F.array_compact(F.array(*failures))
    result_cols = {
        "kept": passed & (F.size(failed_rules) == 0),
        "failed_rules": failed_rules,
    }
    return joined.withColumns(result_cols).drop("cutoffs")


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute document metrics, select cutoffs on the labelled subset, and apply them to all documents."""
    metrics = compute_document_metrics(documents, stratum_col)
    return apply_cutoffs(
        metrics, select_cutoffs(metrics, labels, rules, confidence), rules
    )
