"""Read CSV result sheets, resolving columns against each file's own header.

Spark's CSV reader applies one header to all files by position, which silently misaligns values when headers
differ. This module converts each file's header to a list of field indices and maps columns by name in the same scan.
The cost is independent of the number of distinct headers. Lines end with LF or CRLF, regardless of file size.
"""

from collections.abc import Mapping
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.dates import parse_day_first_date, expand_two_digit_year
from touchline.functions.text import split_csv_line, try_parse_int
from touchline.operators.groups import GroupedRows, total
from touchline.sources.files import scan_files, scan_lines
from touchline.storage.scratch import materialize
from touchline.storage.sizes import get_max_task_bytes

# Maps the 24 result sheet fields from CSV header name to output column name.
SHEET_FIELDS = {
    "Div": "division",
    "Date": "match_date",
    "Time": "match_time",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "FTHG": "fthg",
    "FTAG": "ftag",
    "FTR": "ftr",
    "HTHG": "hthg",
    "HTAG": "htag",
    "HTR": "htr",
    "Referee": "referee",
    "HS": "home_shots",
    "AS": "away_shots",
    "HST": "home_on_target",
    "AST": "away_on_target",
    "HF": "home_fouls",
    "AF": "away_fouls",
    "HC": "home_corners",
    "AC": "away_corners",
    "HY": "home_yellow",
    "AY": "away_yellow",
    "HR": "home_red",
    "AR": "away_red",
}
SHEET_COLUMNS = list(SHEET_FIELDS.values())
TEXT_COLUMNS = [
    "division",
    "match_date",
    "match_time",
    "home_team",
    "away_team",
    "ftr",
    "htr",
    "referee",
]
COUNT_COLUMNS = [name for name in SHEET_COLUMNS if name not in TEXT_COLUMNS]

BYTE_ORDER_MARK = "\ufeff"
LINE_KEY = ["file_path", "line_no"]
MAX_COLUMNS = 5000


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _parse_header(first_line: Column) -> Column:
    return split_csv_line(
        F.ltrim(_strip_carriage_return(first_line), F.lit(BYTE_ORDER_MARK))
    ).alias("header")


def _field_indices(fields: Mapping[str, str]) -> Column:
    """Return the zero-based index of each field in ``header``, or -1 if it is missing."""
    names = F.lit(list(fields)).cast("array<string>")
    return F.transform(
        names, lambda name: F.array_position("header", name).cast("int") - 1
    ).alias("places")


def with_header(files_df: DataFrame) -> DataFrame:
    """Add a ``header`` array parsed from the first line of each file (``file_path``, ``body``)."""
    return files_df.select("*", _parse_header(F.substring_index("body", "\n", 1)))


def split_indexed_lines(
    files_df: DataFrame, fields: Mapping[str, str] = SHEET_FIELDS
) -> DataFrame:
    """Split files into one row per ``line``, with its ``line_no`` (0 for the header) and field indices (``places``)."""
    lines = F.split("body", "\n")
    indexed_df = with_header(files_df).select(
        "file_path", _field_indices(fields), lines.alias("lines")
    )
    unterminated_line_count = F.when(F.element_at("lines", -1) != "", 1).otherwise(0)
    file_lines = F.slice(
        "lines", 1, F.greatest(F.size("lines") - 1 + unterminated_line_count, F.lit(1))
    )
    return indexed_df.select(
        "file_path", "places", F.posexplode(file_lines).alias("line_no", "line")
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    """Drop header rows and parse each remaining indexed line into a ``fields`` array."""

    def reorder_cells(cells: Column) -> Column:
        return F.transform(
            "places",
            lambda index: F.when(F.get(cells, index) != "", F.get(cells, index)),
        )

    # Wrap in a single-element array so Spark splits each line only once, however many expressions use its cells.
    fields = F.transform(
        F.array(split_csv_line(_strip_carriage_return(F.col("line")))), reorder_cells
    )
    return lines_df.filter(F.col("line_no") > 0).withColumn("fields", F.explode(fields))


def _field_columns(fields: Mapping[str, str]) -> list[Column]:
    cells = F.col("fields")
    return [
        cells[index].alias(name, metadata={"field": field})
        for index, (field, name) in enumerate(fields.items())
    ]


def parse_lines(
    lines_df: DataFrame, fields: Mapping[str, str] = SHEET_FIELDS
) -> DataFrame:
    """Parse indexed lines into ``file_path``, ``has_all_fields`` and one string column per field.

    Empty and missing cells become null. Rows where every field is null are dropped.
    """
    non_empty_df = _with_fields(lines_df).filter(F.concat_ws("", "fields") != "")
    return non_empty_df.select(
        "file_path",
        (F.array_min("places") >= 0).alias("has_all_fields"),
        *_field_columns(fields),
    )


def parse_sheet_lines(files_df: DataFrame) -> DataFrame:
    """Parse whole files into the 24 sheet columns using `parse_lines`."""
    return parse_lines(split_indexed_lines(files_df))


def build_field_mapping(headers_df: DataFrame) -> dict[str, str]:
    """Map every distinct non-empty ``header`` name to a unique column name.

    Names are kept unchanged unless they collide under Spark's case-insensitive resolution; those get a numeric suffix.
    """
    names_df = (
        headers_df.select(F.explode("header").alias("name"))
        .filter(F.col("name") != "")
        .distinct()
    )
    fields = sorted(row.name for row in names_df.limit(MAX_COLUMNS + 1).collect())
    if len(fields) > MAX_COLUMNS:
        raise ValueError(
            f"the sheets have more than {MAX_COLUMNS} different header names"
        )
    mapping, used_names = {}, set(LINE_KEY)
    for field in fields:
        candidates = chain([field], (f"{field}_{suffix}" for suffix in count(2)))
        mapping[field] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(mapping[field].lower())
    return mapping


def align_lines_to_fields(lines_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse indexed lines, including blank ones, into ``file_path``, ``line_no`` and one string column per field.

    Each column's original header name is stored in its metadata under ``field``.
    """
    return _with_fields(lines_df).select(
        "file_path", F.col("line_no").cast("bigint"), *_field_columns(fields)
    )


class SheetFolder:
    """Reader for the non-empty CSV files under a folder. The file listing is reused across reads.

    Small files are read whole, without a shuffle. Files too large for one task are split across tasks, and their
    lines are joined to their headers.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        max_task_bytes = get_max_task_bytes(spark)
        self._small = scan_files(spark, folder, "csv", max_bytes=max_task_bytes)
        self._large = scan_lines(spark, folder, "csv", above_bytes=max_task_bytes)

    def headers(self) -> DataFrame:
        """Return the ``file_path`` and ``header`` of every file."""
        return with_header(self._small).drop("body").unionByName(self._large_headers())

    def lines(
        self, fields: Mapping[str, str] = SHEET_FIELDS, *, numbered: bool = False
    ) -> DataFrame:
        """Return the lines of every file in the format of `split_indexed_lines`.

        Unless ``numbered`` is set, ``line_no`` only distinguishes headers from data lines.
        """
        if numbered:
            lines_by_file = GroupedRows(["file_path"], hot=materialize(self._large))
            large_df = lines_by_file.before(
                ["block", "serial"], line_no=total(F.lit(1))
            ).rows
        else:
            block_row_number = F.row_number().over(
                Window.partitionBy("file_path", "block").orderBy("serial")
            )
            large_df = self._large.withColumn(
                "line_no", F.col("block") + block_row_number - 1
            )
        large_df = large_df.join(
            self._large_headers().select("file_path", _field_indices(fields)),
            "file_path",
        )
        return split_indexed_lines(self._small, fields).unionByName(
            large_df.drop("block", "serial")
        )

    def _large_headers(self) -> DataFrame:
        return (
            self._large.filter(F.col("block") == 0)
            .groupBy("file_path")
            .agg(_parse_header(F.min_by("line", "serial")))
        )


def read_sheet_lines(
    spark: SparkSession, folder: str, fields: Mapping[str, str] = SHEET_FIELDS
) -> DataFrame:
    """Read every CSV file under a folder and parse it with `parse_lines`."""
    return parse_lines(SheetFolder(spark, folder).lines(fields), fields)


def build_cast_expressions() -> dict[str, Column]:
    """Return a cast expression for each non-string sheet column. Unparseable values become null."""
    return {
        "match_date": parse_day_first_date("match_date"),
        **{name: try_parse_int(name) for name in COUNT_COLUMNS},
    }


def cast_sheet_columns(lines_df: DataFrame) -> DataFrame:
    """Cast the date and count columns that are present to their target types."""
    return lines_df.withColumns(
        {
            name: expr
            for name, expr in build_cast_expressions().items()
            if name in lines_df.columns
        }
    )


def season_code_from_path() -> Column:
    """Extract the four-digit code from an archive path ``<season code>/<division>.csv``; null for other paths."""
    return F.nullif(F.regexp_extract("file_path", r"\A([0-9]{4})/", 1), F.lit(""))


def season_from_path() -> Column:
    """Derive the season's start year from an archive path."""
    return expand_two_digit_year(F.substring(season_code_from_path(), 1, 2).cast("int"))
