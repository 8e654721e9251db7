"""URL filtering with a curated rule list, falling back to association rules mined from labelled URLs with FP-growth.

Each URL is represented as a set of tokens from its host, path and query. A mined rule associates a token itemset with
a verdict. Rules are pruned by support, confidence and redundancy, then stored in an inverted index so that each URL
is only checked against rules indexed under one of its tokens. The top-ranked rules are held in task memory;
the rest stay in a DataFrame and are matched with a join.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, product
from math import ceil

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import ascii_lower, sanitize_utf8
from touchline.llm.frames import broadcast_if_small
from touchline.operators.tasks import shipped
from touchline.storage.scratch import materialize, new_scratch_path, scratch_scope

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
RULE_SCHEMA = (
    "combination array<string>, verdict string, confidence double, support double"
)


@dataclass(frozen=True)
class ListedRule:
    """A curated rule that assigns a verdict to paths starting with ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MinedRule:
    """An association rule from ``tokens`` to ``verdict``. Its ``support`` is the fraction of URLs that have both."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float


@dataclass(frozen=True)
class RuleTable:
    """All mined rules, as ``rows`` of a token ``combination`` with its ``verdict``, ``confidence`` and ``support``.

    ``twins`` maps each canonical token to its equivalent tokens. The top ``max_rules`` rows are held in task memory;
    this limit does not affect results.
    """

    rows: DataFrame
    twins: Mapping[str, list[str]]
    max_rules: int

    def ranked(self) -> DataFrame:
        """Return the rules sorted by highest confidence, then highest support, then fewest tokens."""
        return self.rows.orderBy(*_rule_sort_keys())


def _rule_sort_keys() -> list[Column]:
    neg_confidence = (-F.col("confidence")).alias("doubt")
    neg_support = (-F.col("support")).alias("rarity")
    return [
        neg_confidence,
        neg_support,
        F.size("combination").alias("length"),
        F.col("combination"),
    ]


def split_url(url: str = "url") -> tuple[Column, Column, Column]:
    """Split a URL into its ASCII-lowercased host, path and query. All are empty if it is null or lacks ``://``."""
    host, path, query = (
        F.regexp_extract(sanitize_utf8(url), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return ascii_lower(host), path, query


def tokenize_url(url: str = "url") -> Column:
    """Return a URL's distinct lowercase tokens of up to 64 letters, prefixed by component, e.g. ``path:news``."""

    def tokenize_component(prefix: str, component: Column) -> Column:
        tokens = F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}{1,64}"), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    return F.array_distinct(
        F.concat(*map(tokenize_component, ("host", "path", "query"), split_url(url)))
    )


def match_listed_rule(rules: Sequence[ListedRule], url: str = "url") -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties are broken by list order."""
    host, path, _ = split_url(url)
    rule_matches = (
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name string, verdict string>")
    )


def _find_frequent_tokens(examples: DataFrame, min_urls: int) -> dict[str, list[str]]:
    """Find the tokens that occur in at least ``min_urls`` URLs, grouped into equivalence classes.

    Tokens are equivalent if they occur in exactly the same URLs. Each class is keyed by its first (canonical) token.
    The token count is bounded by the mean tokens per URL divided by the minimum support, regardless of input size.
    """
    occurrences = examples.select(F.explode("tokens").alias("token"), "mark")
    counts = occurrences.groupBy("token").agg(
        F.count("*").alias("urls"), F.bit_xor("mark").alias("marks")
    )
    classes = (
        counts.filter(F.col("urls") >= min_urls)
        .groupBy("urls", "marks")
        .agg(F.sort_array(F.collect_list("token")))
    )
    return {tokens[0]: tokens for *_, tokens in classes.collect()}


def _mine_candidate_itemsets(
    transactions: DataFrame, min_urls: int, max_length: int, long_url_threshold: int
) -> DataFrame:
    """Return a superset of the token itemsets that occur with the same verdict in at least ``min_urls`` URLs.

    FP-growth enumerates every subset of a frequent itemset, which is intractable for long URLs. These are mined
    separately with PrefixSpan, up to the maximum rule length. The support threshold is split between the two groups:
    an itemset that is below the threshold in both cannot be frequent overall.
    """
    baskets = transactions.select(
        F.array_append("tokens", F.col("verdict")).alias("items")
    )
    short = baskets.filter(F.size("items") <= long_url_threshold)
    long = baskets.filter(F.size("items") > long_url_threshold)
    short_count = short.count()
    long_count = long.count()
    long_quota = min(long_count, min_urls // 2)
    itemsets = baskets.limit(0)
    # Spark rounds the minimum count up, so lower it by 0.5 to avoid floating-point rounding errors.
    if short_count >= min_urls - long_quota:
        miner = FPGrowth(minSupport=(min_urls - long_quota - 0.5) / short_count)
        itemsets = itemsets.union(miner.fit(short).freqItemsets.select("items"))
    if long_count > long_quota:
        miner = PrefixSpan(
            minSupport=(long_quota + 0.5) / long_count, maxPatternLength=max_length + 1
        )
        patterns = miner.findFrequentSequentialPatterns(
            long.select(F.array("items").alias("sequence"))
        )
        itemsets = itemsets.union(patterns.select(F.flatten("sequence")))
    tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK])))
    with_verdict = itemsets.filter(
        (F.size(tokens) < F.size("items")) & F.size(tokens).between(1, max_length)
    )
    return with_verdict.select(tokens.alias("combination")).distinct()


def _compute_rule_stats(candidates: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the majority ``verdict``, its ``confidence`` and its support count (``urls``) per ``combination``."""
    postings = broadcast_if_small(
        candidates.withColumn("token", F.array_max("combination"))
    )
    token_sets = (
        transactions.groupBy("tokens", "verdict")
        .count()
        .withColumn("token", F.explode("tokens"))
    )
    matched = token_sets.join(postings, "token").filter(
        F.size(F.array_except("combination", "tokens")) == 0
    )
    counts = matched.groupBy("combination", "verdict").agg(F.sum("count").alias("urls"))
    return counts.groupBy("combination").agg(
        F.max_by("verdict", "urls").alias("verdict"),
        (F.max("urls") / F.sum("urls")).alias("confidence"),
        F.max("urls").alias("urls"),
    )


def _prune_redundant_rules(rules: DataFrame, max_length: int) -> DataFrame:
    """Keep the rules with higher confidence than all their sub-rules. A sub-rule never has lower support."""
    tokens = F.col("combination")
    subsets = (
        F.when(
            F.size(tokens) > max(length, indices[-1]),
            F.array(*(F.get(tokens, index) for index in indices)),
        )
        for length in range(1, max_length)
        for indices in combinations(range(max_length), length)
    )
    rule_subsets = rules.withColumn(
        "part",
        F.explode(F.array_compact(F.array(*subsets).cast("array<array<string>>"))),
    )
    sub_rules = rules.filter(F.size(tokens) < max_length).select(
        tokens.alias("part"), F.col("confidence").alias("rival")
    )
    redundant = rule_subsets.join(sub_rules, "part").filter(
        F.col("rival") >= F.col("confidence")
    )
    return rules.join(redundant.select("combination"), "combination", "left_anti")


def mine_rule_table(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_count: int = 10,
    min_confidence: float = 0.95,
    max_length: int = 3,
    long_from: int = 13,
    max_rules: int = 100_000,
) -> RuleTable:
    """Mine all rules of up to ``max_length`` tokens from rows with a ``url`` and a ``verdict``.

    A rule is pruned if a sub-rule has equal or higher confidence. Support and confidence are computed over all tokens
    of all URLs. Rows are deduplicated, and verdicts other than ``allow`` and ``block`` are ignored. URLs with at least
    ``long_from`` frequent tokens are mined separately, and rules beyond the top ``max_rules`` are matched with a join.
    Neither setting affects the results.
    """
    if not (0 < min_support <= 1 and 0.5 < min_confidence <= 1 and min_count >= 1):
        raise ValueError(
            "min_support and min_count must be positive, and min_confidence above 0.5"
        )
    deduplicated = (
        labelled.select("url", "verdict")
        .filter(F.col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    spark = labelled.sparkSession
    path = new_scratch_path(spark, "rules")
    with scratch_scope(spark):
        row_hash = F.xxhash64("url", "verdict").alias("mark")
        examples = materialize(
            deduplicated.select(tokenize_url().alias("tokens"), "verdict", row_hash)
        )
        total = examples.count()
        min_urls = max(min_count, ceil(min_support * total))
        token_classes = _find_frequent_tokens(examples, min_urls)
        if not token_classes:
            return RuleTable(
                spark.createDataFrame([], RULE_SCHEMA), token_classes, max_rules
            )
        frequent_tokens = F.sort_array(
            F.filter("tokens", lambda token: token.isin(list(token_classes)))
        )
        transactions = materialize(
            examples.select(frequent_tokens.alias("tokens"), "verdict")
        )
        rule_stats = _compute_rule_stats(
            _mine_candidate_itemsets(transactions, min_urls, max_length, long_from),
            transactions,
        )
        strong_rules = rule_stats.filter(
            (F.col("urls") >= min_urls) & (F.col("confidence") >= min_confidence)
        )
        strong_rules = materialize(
            strong_rules.withColumn("support", F.col("urls") / total).drop("urls")
        )
        _prune_redundant_rules(strong_rules, max_length).write.parquet(path)
    return RuleTable(
        spark.read.schema(RULE_SCHEMA).parquet(path), token_classes, max_rules
    )


def mine_url_rules(labelled: DataFrame, **settings: float) -> list[MinedRule]:
    """Collect the rules from `mine_rule_table` in rank order, expanded over all equivalent tokens.

    Intended for inspection; use the rule table for larger workloads.
    """
    table = mine_rule_table(labelled, **settings)
    return [
        MinedRule(frozenset(variant), *rule_fields)
        for combination, *rule_fields in table.ranked().collect()
        for variant in product(*map(table.twins.get, combination))
    ]


def _canonical_token_map(twins: Mapping[str, list[str]]) -> dict[str, str]:
    return {token: canonical for canonical, tokens in twins.items() for token in tokens}


def _select_representative_tokens(
    tokens: list[str], canonical_map: Mapping[str, str]
) -> dict[str, str]:
    """Map the canonical token of each equivalence class in a URL to the smallest member that the URL contains."""
    return {
        canonical_map[token]: token
        for token in sorted(tokens, reverse=True)
        if token in canonical_map
    }


def mined_rule(
    rules: Sequence[MinedRule],
    url: str = "url",
    twins: Mapping[str, list[str]] | None = None,
) -> Column:
    """Return the ``tokens``, ``verdict`` and ``confidence`` of the first matching rule, or null if none matches.

    A rule matches if the URL contains each of its tokens, or an equivalent token listed in ``twins``.
    """
    token_counts = Counter(token for rule in rules for token in rule.tokens)
    canonical_map = {token: token for token in token_counts} | _canonical_token_map(
        twins or {}
    )
    postings = defaultdict(list)
    for rank, rule in enumerate(rules):
        postings[min(sorted(rule.tokens), key=token_counts.get)].append(
            (rank, rule.tokens)
        )
    result_type = pa.struct(
        {"tokens": pa.string(), "verdict": pa.string(), "confidence": pa.float64()}
    )

    def find_first_match(
        representatives: dict[str, str],
    ) -> tuple[str, str, float] | None:
        tokens = set(representatives)
        candidates = (
            posting for token in tokens for posting in postings.get(token, ())
        )
        first = min(
            (rank for rank, required in candidates if required <= tokens), default=None
        )
        if first is None:
            return None
        return (
            " ".join(sorted(map(representatives.get, rules[first].tokens))),
            rules[first].verdict,
            rules[first].confidence,
        )

    def match_batch(token_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_first_match(_select_representative_tokens(tokens, canonical_map))
                for tokens in token_lists.to_pylist()
            ],
            result_type,
        )

    return F.arrow_udf(
        shipped(match_batch), "struct<tokens string, verdict string, confidence double>"
    )(tokenize_url(url))


def _join_mined_rules(pages: DataFrame, table: RuleTable) -> DataFrame:
    """Add the `mined_rule` result as ``mined`` via an inverted index join, matching each frequent token set once."""
    canonical_map = _canonical_token_map(table.twins)

    def canonicalize_batch(token_lists: pa.Array) -> pa.Array:
        token_maps = [
            list(_select_representative_tokens(tokens, canonical_map).items())
            for tokens in token_lists.to_pylist()
        ]
        return pa.array(token_maps, pa.map_(pa.string(), pa.string()))

    tokenized = pages.withColumn(
        "own",
        F.arrow_udf(shipped(canonicalize_batch), "map<string, string>")(tokenize_url()),
    )
    tokenized = materialize(
        tokenized.withColumn("kind", F.sort_array(F.map_keys("own")))
    )
    token_sets = (
        tokenized.select("kind").distinct().withColumn("token", F.explode("kind"))
    )
    postings = table.rows.withColumn("token", F.array_max("combination"))
    matched = token_sets.join(postings, "token").filter(
        F.size(F.array_except("combination", "kind")) == 0
    )
    best_rules = materialize(
        matched.groupBy("kind").agg(
            F.min(F.struct(*_rule_sort_keys(), "verdict", "confidence")).alias("best")
        )
    )
    tokens = F.array_join(
        F.sort_array(
            F.transform("best.combination", lambda token: F.col("own")[token])
        ),
        " ",
    )
    mined = F.when(
        F.isnotnull("best"),
        F.struct(tokens.alias("tokens"), "best.verdict", "best.confidence"),
    )
    return tokenized.join(best_rules, "kind", "left").select(
        *pages.columns, mined.alias("mined")
    )


def _with_mined_rule(
    pages: DataFrame, rules: RuleTable | Sequence[MinedRule]
) -> DataFrame:
    if not isinstance(rules, RuleTable):
        return pages.withColumn("mined", mined_rule(rules))
    top_rows = rules.ranked().limit(rules.max_rules + 1).collect()
    in_memory_rules = [
        MinedRule(frozenset(combination), *rule_fields)
        for combination, *rule_fields in top_rows[: rules.max_rules]
    ]
    matched = pages.withColumn("mined", mined_rule(in_memory_rules, twins=rules.twins))
    if len(in_memory_rules) == len(top_rows):
        return matched
    matched = materialize(matched)
    fallback_matches = _join_mined_rules(
        matched.filter(F.isnull("mined")).drop("mined"), rules
    )
    return matched.filter(F.isnotnull("mined")).unionByName(fallback_matches)


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: RuleTable | Sequence[MinedRule],
    default: str = ALLOW,
    id_column: str = "page_id",
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, listed ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    Listed rules take precedence over mined rules. Unmatched, null and malformed URLs get the ``default`` verdict.
    """
    host, path, _ = split_url()
    with_mined = _with_mined_rule(
        pages.select(F.col(id_column).alias("id"), "url"), mined_rules
    )
    with_rules = with_mined.select(
        "id",
        host.alias("host"),
        path.alias("path"),
        match_listed_rule(listed_rules).alias("listed"),
        "mined",
    )
    applied_mined_rule = F.when(F.isnull("listed"), F.col("mined"))
    return with_rules.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("listed.name").alias("rule"),
        F.coalesce("listed.verdict", "mined.verdict", F.lit(default)).alias("verdict"),
        applied_mined_rule["tokens"].alias("mined_rule"),
        applied_mined_rule["confidence"].alias("confidence"),
    )
