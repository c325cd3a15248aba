"""Optimization barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so downstream filters and joins don't recompute it. Select the result as its own column.

    Predicate pushdown inlines the expressions that a filter references, but it stops at an explode.
    """
    return F.explode(F.array(expr))
