"""Tables with declared types, defaults and required columns, enforced when rows are written."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    required: bool = False
    default: Column | None = None


def conform(rows: DataFrame, table: str, fields: list[Field]) -> DataFrame:
    """``rows`` in the declared columns and types, defaults in place of nulls.

    A column that ``rows`` lacks holds its default.  Writing a row without a required value fails.
    """
    columns = []
    for field in fields:
        value = F.col(field.name) if field.name in rows.columns else F.lit(None)
        value = value.cast(field.type)
        if field.default is not None:
            value = F.coalesce(value, field.default.cast(field.type))
        if field.required:
            value = F.coalesce(value, F.raise_error(F.lit(f"{table}.{field.name} must not be null")).cast(field.type))
        columns.append(value.alias(field.name))
    return rows.select(*columns)
