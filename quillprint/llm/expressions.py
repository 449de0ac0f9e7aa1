"""Helpers for column expressions that use higher-order functions or modular arithmetic."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, transform

_ANSI_SETTING = "spark.sql.ansi.enabled"
_ANSI_LOCK = threading.RLock()


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body references it for every array element."""
    return transform(array(value), body)[0]


@contextmanager
def wrapping_integers(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable ANSI mode so that integers wrap around on overflow.

    This applies to transformations defined inside the block, regardless of when they execute. Those defined outside
    keep the session's own overflow checks. The setting is session-wide, so do not run actions inside the block.
    """
    with _ANSI_LOCK:
        previous_value = spark.conf.get(_ANSI_SETTING)
        spark.conf.set(_ANSI_SETTING, "false")
        try:
            yield
        finally:
            spark.conf.set(_ANSI_SETTING, previous_value)
