"""Build training shards from raw documents: drop toxic, near-duplicate and contaminated documents, mix sources, and shard.

Each stage is checkpointed as Parquet in the shared directory and read back by the next stage. When run as a script
with ``--data FOLDER --output FOLDER``, every stage is saved under the output directory so an interrupted run can resume.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.decontamination import Decontaminator
from touchline.llm.mixing import mix_documents
from touchline.llm.queries import (
    MAX_BIT_DISTANCE,
    MIXTURE_CONFIG,
    NUM_SHARDS,
    SHINGLE_WORDS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
)
from touchline.llm.sharding import repartition_by_shard
from touchline.llm.simhash import drop_near_duplicates
from touchline.llm.stages import run_stages
from touchline.llm.toxicity import drop_toxic, fit_toxicity
from touchline.session import build_session
from touchline.storage.scratch import make_iteration_checkpointer


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs,
        fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels")),
        TOXICITY_THRESHOLD,
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash fingerprint, keeping one document per near-duplicate cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return Decontaminator(read_corpus_table(spark, sf_dir, "benchmark")).drop_leaks(
        docs
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the configured source mixture."""
    return mix_documents(docs, MIXTURE_CONFIG)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column and repartition the documents by it."""
    return repartition_by_shard(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_leaks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a data directory."""
    checkpoint = make_iteration_checkpointer(spark)
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages missing from the output directory and print each stage's output row count."""
    parser = ArgumentParser(
        description="From raw documents to training shards. Run it again to resume."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds the tables, each as <name>.parquet",
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="gets one subfolder per stage"
    )
    parser.add_argument(
        "--master", help="Spark's master URL, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    docs = read_corpus_table(build_session(args.master), args.data)
    for name, row_count in run_stages(
        STAGES, docs, args.data, args.output
    ).figures.items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
