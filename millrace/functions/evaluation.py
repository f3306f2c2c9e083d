"""Optimizer barrier that prevents Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated once per row regardless of downstream use.

    Predicate pushdown inlines a projected expression into the filter, so filtering on a parsed
    field would parse every line again. Filters on a generator's output are not pushed below it.
    Use the result directly in ``select`` or ``withColumn``, not nested in another expression.
    """
    return F.explode(F.array(expr))
