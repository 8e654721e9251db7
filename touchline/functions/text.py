"""Column expressions for parsing raw text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.columns import ColumnOrName, to_column

CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def folded(name: ColumnOrName) -> Column:
    """Trim and lowercase a name so that comparisons ignore case and surrounding spaces."""
    return F.lower(F.trim(name))


def try_parse_int(text: ColumnOrName) -> Column:
    """Parse a string as an integer; null for non-integer values such as ``NA``, ``-`` or ``1.5``."""
    return F.when(
        to_column(text).rlike(r"\A[+-]?[0-9]+\z"), to_column(text).try_cast("int")
    )


def _unquote_field(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of fields. Unlike ``from_csv``, this does not require a known field count."""
    line = to_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN)
    )
    return F.when(
        line.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(line, ","))


def parse_strict_json(body: ColumnOrName, schema_ddl: str) -> Column:
    """Parse ``body`` with ``schema_ddl`` into a one-element array; empty unless it is one complete JSON object.

    ``from_json`` returns partial results for a truncated document and ignores text after a complete one. To detect
    both, the body is parsed as the first field of an envelope whose last field is reached only if the body is complete.
    The body must also parse as a single array element, which rejects trailing text that is valid inside the envelope.
    """
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), to_column(body), F.lit("]"))) == 1
    )
    envelope = F.from_json(
        F.concat(F.lit('{"document":'), to_column(body), F.lit(',"complete":true}')),
        f"document struct<{schema_ddl}>, complete boolean, corrupt string",
        STRICT_JSON_OPTIONS,
    )
    valid_envelopes = F.filter(
        F.array(envelope),
        lambda x: x["complete"] & x["corrupt"].isNull() & is_single_value,
    )
    return valid_envelopes["document"]
