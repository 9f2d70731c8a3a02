"""Strict string casts. Unlike Spark's built-in casts, these return null for padded values and partial dates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, StringType, StructType

_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_integer(text: Column, data_type: IntegralType | str = "int") -> Column:
    """Parse ASCII digits with an optional sign, returning null on invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def to_type(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type)
    if isinstance(data_type, DateType):
        return to_day(text)
    return text.try_cast(data_type)


def apply_schema(columns: Iterable[Column], schema: StructType) -> list[Column]:
    """Cast and rename string columns to match `schema` by position."""
    return [
        to_type(col, field.dataType).alias(field.name)
        for col, field in zip(columns, schema, strict=True)
    ]
