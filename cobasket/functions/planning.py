"""Expressions that control how Spark optimizes a query."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression so that a downstream filter does not reevaluate it.

    Spark pushes a filter below a projection by inlining the expression. It cannot do that with a
    generator, so the value is exploded from a single-element array.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` only once.

    Without this, an expression used inside a lambda is reevaluated for every element.
    """
    return F.transform(F.array(expr), lambda x: body(x))[0]
