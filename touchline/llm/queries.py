"""Corpus operators exposed as named ``(spark, data_dir) -> DataFrame`` queries with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.columns import text_or_empty
from touchline.llm.decontamination import Decontaminator
from touchline.llm.language_id import fit_language_identifier, identify_languages
from touchline.llm.language_model import fit_language_model
from touchline.llm.mixing import MixtureConfig, plan_mixture
from touchline.llm.quality import evaluate_quality
from touchline.llm.repeats import remove_repeats
from touchline.llm.sharding import build_shard_manifest, shard_id_for_key
from touchline.llm.simhash import find_near_duplicate_groups
from touchline.llm.toxicity import fit_toxicity, score_toxicity
from touchline.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    match_listed_rule,
    mine_rule_table,
)

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_REPEAT_BYTES = 200
NUM_SHARDS = 16
TOXICITY_THRESHOLD = 0.5
MIXTURE_CONFIG = MixtureConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
URL_RULES = (
    ListedRule(ALLOW, "org"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the given holdout fold. Always false for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a hidden Markov model and a token-count baseline, both fit on 90% of the corpus."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(10, 0)
    model = fit_language_model(documents.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the allow/block list, falling back to rules mined from the URLs the list labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    labelled_urls = pages.select(
        "url", match_listed_rule(URL_RULES)["verdict"].alias("verdict")
    )
    return classify_urls(pages, URL_RULES, mine_rule_table(labelled_urls))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its language's certified thresholds."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.array_join("failed_rules", ", ").alias("failed_rules"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and slots in the planned mixture, along with its source's target."""
    usage = plan_mixture(read_corpus_table(spark, data_dir), MIXTURE_CONFIG).usage()
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "slots"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return per-document removal counts and a SHA-256 of the remaining bytes."""
    return remove_repeats(read_corpus_table(spark, data_dir), MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with classifiers trained on 75% of the corpus."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(4, 2)
    languages = identify_languages(
        documents, fit_language_identifier(documents.filter(~is_held_out))
    )
    return languages.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they contain, either verbatim or with a few word edits."""
    return Decontaminator(read_corpus_table(spark, data_dir, "benchmark")).leaks(
        read_corpus_table(spark, data_dir)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard if one more shard were added."""
    entries = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return build_shard_manifest(entries, NUM_SHARDS).withColumn(
        "grown_shard", shard_id_for_key("doc_id", NUM_SHARDS + 1)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passage count, using a model fit on 80% of the labels."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(5, 0)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
