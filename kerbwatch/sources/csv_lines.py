"""Parse delivered CSV lines into typed rows with a validation status.

Spark's CSV parser tolerates malformed quotes and accepts numbers such as ``1d`` or ``NaN``. Deliveries
with these errors must be rejected, so their lines are parsed with regular expressions instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat,
    expr,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from kerbwatch.sources import schemas
from kerbwatch.sources.schemas import KEY

# Target table for each record kind.
RECORD_KINDS = {
    "collision": "collisions",
    "vehicle": "vehicles",
    "casualty": "casualties",
}

LINE_ID_COLUMNS = ("delivery_id", "line_no")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", "NULL", '""', '"NULL"'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _typed_field_pattern(data_type: DataType) -> str:
    if data_type == schemas.TEXT:
        return FIELD_PATTERN
    value_pattern = f"(?:{INTEGER_PATTERN if isinstance(data_type, IntegralType) else DECIMAL_PATTERN}|NULL)?"
    return f'"{value_pattern}"|{value_pattern}'


def _line_pattern(field_patterns: Iterable[str]) -> str:
    return r"\A" + ",".join(f"(?>{pattern})" for pattern in field_patterns) + r"\z"


def parse_lines(lines_df: DataFrame, record_kind: str) -> DataFrame:
    """Parse each data line of ``record_kind`` into its ID columns, ``line_text``, ``status`` and ``record``.

    The status is ``field_count``, ``bad_number``, ``no_key`` or ``ok``, whichever applies first.
    ``record`` is null unless the status is ``ok``.
    """
    schema = schemas.TABLE_SCHEMAS[RECORD_KINDS[record_kind]]
    line = col("line")
    raw_fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_line_pattern([FIELD_PATTERN] * len(schema))),
        regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD_PATTERN}),")),
    )
    cast_exprs = ", ".join(
        f"try_cast(get(texts, {index}) AS {field.dataType.simpleString()}) AS {field.name}"
        for index, field in enumerate(schema)
    )
    matches_schema = line.rlike(
        _line_pattern(_typed_field_pattern(field.dataType) for field in schema)
    )
    # A well-formed number is cast to null only if it overflows its type.
    non_null_count = expr(
        " + ".join(f"int(record.{name} IS NOT NULL)" for name in schema.names)
    )
    status = (
        when(~array_size("texts").eqNullSafe(len(schema)), "field_count")
        .when(
            ~matches_schema | (non_null_count < size(array_compact("texts"))),
            "bad_number",
        )
        .when(isnull(f"record.{KEY}"), "no_key")
        .otherwise("ok")
    )
    return (
        lines_df.where((col("record_kind") == record_kind) & (col("line_no") != 1))
        .where(~col("line_text").isin("", "\r"))
        .withColumn("line", regexp_replace("line_text", r"\r\z", ""))
        .withColumn("texts", transform(raw_fields, _unquote_field))
        .withColumn("record", expr(f"struct({cast_exprs})"))
        .withColumn("status", status)
        .select(
            *LINE_ID_COLUMNS,
            "line_text",
            "status",
            when(is_ok(), col("record")).alias("record"),
        )
    )


def is_ok() -> Column:
    """Return a predicate matching successfully parsed lines."""
    return col("status") == "ok"
