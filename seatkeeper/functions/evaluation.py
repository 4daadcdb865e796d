"""Helpers to avoid repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_pushdown(column: Column) -> Column:
    """Wrap a column so downstream filters do not recompute it. Use at most once per projection.

    Predicate pushdown inlines the expression at every reference in a filter, which triples the
    cost of parsing or normalising a value. Spark cannot push such a filter through a generator.
    """
    return F.explode(F.array(column))
