"""Build large column expressions once per application."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Built = TypeVar("Built")


def as_column(value: Column | str) -> Column:
    """The column itself, or the column of that name."""
    return F.col(value) if isinstance(value, str) else value


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Remember the expressions that ``build`` makes from column names, or from nothing.

    Every node of an expression costs several calls into the JVM, which adds up to seconds in each
    micro-batch of a stream. Expressions are immutable and tied to no table, so they can be shared.
    """

    @lru_cache(maxsize=64)
    def remembered(_context: SparkContext, *names: str) -> Built:
        return build(*names)

    @wraps(build)
    def reuse(*arguments: object) -> Built:
        if all(isinstance(argument, (str, tuple)) for argument in arguments):
            return remembered(SparkContext.getOrCreate(), *arguments)
        return build(*arguments)

    return reuse
