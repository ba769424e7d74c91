"""Memoization of Spark expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Expression = TypeVar("Expression")


def built_once(build: Callable[..., Expression]) -> Callable[..., Expression]:
    """Memoize an expression builder, because each operator in an expression costs several JVM calls.

    Expressions are bound to the JVM that created them, so the cache key includes the Spark context.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Expression:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
