"""Column expressions shared by the corpus operators. All run natively in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.columns import ColumnOrName, to_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(to_column(text), F.lit(""))


def sanitize_utf8(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def split_on_whitespace(text: ColumnOrName = "text") -> Column:
    """Split text on ASCII whitespace into an array of non-empty tokens."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def content_key() -> Column:
    """Return a deterministic 16-byte hash of ``doc_id`` and ``text``. Never null."""
    return F.unhex(
        F.md5(
            F.concat_ws(
                ":", F.sha2(text_or_empty(), 256), F.col("doc_id").cast("string")
            )
        )
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark may otherwise re-evaluate it for each array element."""
    return F.transform(F.array(value), func)[0]
