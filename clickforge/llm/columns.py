"""Carry all columns of a table past an operator, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, **more: Column) -> DataFrame:
    """The columns of ``docs`` as one struct ``row``, which no name of ``more`` can clash with."""
    return docs.select(F.struct("*").alias("row"), *(column.alias(name) for name, column in more.items()))


def unpacked(table: DataFrame, names: list[str], **new: Column) -> DataFrame:
    """The columns ``names`` of ``row``; those in ``new`` take the place of the old, or come after them."""
    return table.select(*(new.get(name, F.col(f"row.`{name}`")).alias(name) for name in names),
                        *(column.alias(name) for name, column in new.items() if name not in names))
