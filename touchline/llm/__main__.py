"""CLI for the corpus operators: ``python -m touchline.llm COMMAND --data FOLDER --output FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import queries
from touchline.llm.mixing import mix_blocks
from touchline.llm.repeats import remove_repeats
from touchline.llm.sharding import write_shards
from touchline.session import build_session
from touchline.sinks.tables import write_table


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from each document. A partially removed multi-byte character becomes U+FFFD."""
    deduped_df = remove_repeats(
        queries.read_corpus_table(spark, data_dir), queries.MIN_REPEAT_BYTES
    )
    return deduped_df.select(
        "doc_id", F.make_valid_utf8(F.col("kept").cast("string")).alias("text"), "spans"
    )


def training_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mixed training stream, with one block of words per slot."""
    return mix_blocks(
        queries.read_corpus_table(spark, data_dir), queries.MIXTURE_CONFIG
    )


TABLES = (
    queries.language_model_scores,
    queries.url_verdicts,
    queries.simhash_groups,
    queries.quality_verdicts,
    queries.source_mixture,
    training_blocks,
    queries.repeated_passages,
    texts_without_repeats,
    queries.document_languages,
    queries.benchmark_leaks,
    queries.document_shards,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected operator and write its result as Parquet."""
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds the tables, each as <name>.parquet",
    )
    common.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where to write; must not exist yet",
    )
    common.add_argument(
        "--master", help="Spark's master URL, unless spark-submit sets it"
    )
    parser = ArgumentParser(
        prog="touchline.llm", description="Preparing text for language-model training."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in TABLES:
        commands.add_parser(
            query.__name__, parents=[common], help=query.__doc__
        ).set_defaults(table=query)
    shard_parser = commands.add_parser(
        "write_shards", parents=[common], help="The documents, in one folder per shard."
    )
    shard_parser.add_argument("--shards", type=int, default=queries.NUM_SHARDS)
    shard_parser.set_defaults(table=None)

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.table:
        write_table(args.table(spark, args.data), args.output)
    else:
        write_shards(
            queries.read_corpus_table(spark, args.data), args.output, args.shards
        )


if __name__ == "__main__":
    main()
