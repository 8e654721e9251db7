"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row score size count fingerprint toxic quality kept spans document tie weight family language stratum "
    "n_words item item_id taken times place entry verdict host a.b"
).split()


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame with at most three partitions, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=False)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a DataFrame with `make_df` and add extra columns that operators must tolerate and leave unchanged."""
    return make_df(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def prose(seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstu") -> str:
    """Generate seeded random text in which a few words are common and most are rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(num_words)
    )


def make_edge_case_rows(long_doc_words: int = 30_000) -> list[tuple]:
    """Build rows covering nulls in every column; empty, blank, very long and non-Latin text; and duplicate texts, rows and IDs."""
    duplicate_text = prose(1, 80)
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n\x0b\x0c", "en", None),
        (4, "One", "en", "b"),
        (
            5,
            "ÉTÉ Straße\u00a0joined 日本語 😀\n\nsame line\nsame line\x00 #$",
            "de",
            "B",
        ),
        (6, duplicate_text, "en", "b"),
        (6, duplicate_text, "en", "b"),
        (7, duplicate_text.upper().replace(" ", "\n "), "en", "é"),
        (7, prose(2, 70), "en", "a"),
        (None, prose(3, 90), "en", "a"),
        (None, None, None, None),
        (-8, prose(4, long_doc_words), "en", "a"),
        (9, "x" * 5000, "en", "b"),
        (10, "again and " * 300, "en", None),
    ]


def split(text: str | None, lower: bool = True) -> list[str]:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters by default."""
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
