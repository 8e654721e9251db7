"""Helpers for referencing and flattening columns."""

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 when the group has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def flatten_struct(
    struct_col: Column, schema: StructType, prefix: str = ""
) -> Iterator[Column]:
    """Yield each leaf field of a nested struct, aliased by its path: ``venue.city`` becomes ``venue_city``."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from flatten_struct(
                struct_col[field.name], field.dataType, f"{prefix}{field.name}_"
            )
        else:
            yield struct_col[field.name].alias(prefix + field.name)
