"""Column expressions that use only Spark built-in functions and work on both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-in functions accept."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(*fields: Column | str) -> Column:
    """Project expensive named expressions through a generator so Spark doesn't re-evaluate them in later filters."""
    return F.inline(F.array(F.struct(*fields)))
