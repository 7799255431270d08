"""Helpers that avoid rebuilding or re-evaluating expensive expressions."""

import functools
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder, keyed by SparkContext and arguments.

    Building a large expression takes thousands of JVM calls, which jobs would otherwise repeat for every batch or run.
    """

    @functools.lru_cache(maxsize=32)
    def build_cached(sc: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @functools.wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown so filters use the computed values.

    Catalyst inlines a projected column's expression into every filter on it, repeating the parsing or matching for
    each row. It can't inline through a generator, and this one emits exactly one row per input row.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(
        *(name for name in rows.columns if name not in columns),
        F.inline(F.array(columns_struct))
    )
