"""Schema validation and enforcement, applied to inputs before anything is written."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from tripmill.errors import SchemaError

NewColumnPolicy = Literal["refuse", "add", "ignore"]


def require_columns(
    df: DataFrame, expected_types: Mapping[str, type[DataType]], input_name: str
) -> None:
    """Raise ``SchemaError`` for missing or mistyped columns, matching names case-insensitively."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for name, expected_type in expected_types.items():
        if name.lower() not in actual_types:
            errors.append(f"lacks the column {name}")
        elif not isinstance(actual_types[name.lower()], expected_type):
            errors.append(f"has {name} as {actual_types[name.lower()].simpleString()}")
    if errors:
        raise SchemaError(f"{input_name} {' and '.join(errors)}.")


def conform_to_schema(
    df: DataFrame, schema: StructType, new_columns: NewColumnPolicy = "refuse"
) -> DataFrame:
    """Rename, reorder and cast columns to fit ``schema``, matching names case-insensitively.

    Missing columns are rejected because they would be silently filled with nulls. Numeric types
    may differ from the schema, but a lossy cast fails the job.
    """
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    expected_types = {
        field.name: (
            NumericType
            if isinstance(field.dataType, NumericType)
            else type(field.dataType)
        )
        for field in schema
    }
    require_columns(df, expected_types, "The file")

    expected_names = {name.lower() for name in schema.names}
    extra_columns = [name for name in df.columns if name.lower() not in expected_names]
    if extra_columns and new_columns == "refuse":
        raise SchemaError(
            f"The file has columns that the table lacks: {', '.join(extra_columns)}."
        )

    source_fields = {field.name.lower(): field for field in df.schema}
    columns = [
        _cast_losslessly(source_fields[field.name.lower()], field) for field in schema
    ]
    return df.select(*columns, *(extra_columns if new_columns == "add" else []))


def _cast_losslessly(source: StructField, target: StructField) -> Column | str:
    if (source.name, source.dataType) == (target.name, target.dataType):
        return source.name
    value = col(source.name)
    cast_value = value.try_cast(target.dataType)
    is_lossless = cast_value.try_cast(source.dataType).eqNullSafe(value)
    error_message = (
        f"A value of {source.name} does not fit {target.dataType.simpleString()}"
    )
    return (
        when(is_lossless, cast_value)
        .otherwise(raise_error(error_message))
        .alias(target.name)
    )
