"""Helpers that prevent Spark from re-evaluating an expensive expression at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so Spark cannot inline it into later filters or projections."""
    return F.explode(F.array(expr))


def evaluate_fields_once(expr: Column) -> Column:
    """Like `evaluate_once`, but expand a struct into one column per field."""
    return F.inline(F.array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once regardless of how often `func` references it."""
    return F.get(F.transform(F.array(expr), func), 0)
