"""Numeric column helpers shared by features and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    get,
    lit,
    md5,
    substring,
    try_divide,
    when,
)

# A polarity or score counts as greater than another only if the difference exceeds this tolerance.
COMPARISON_TOLERANCE = 0.00001

_ZERO_TOLERANCE = 1e-12


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0.0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def snap_to_zero(value: Column) -> Column:
    """Round near-zero floating-point error to zero, so that the sign does not depend on summation order."""
    return when(F.abs(value) <= _ZERO_TOLERANCE, 0.0).otherwise(value)


def exceeds_threshold(value: Column, threshold: Column | float) -> Column:
    """Check whether the value exceeds the threshold by more than ``COMPARISON_TOLERANCE``."""
    return value - threshold > COMPARISON_TOLERANCE


def try_cast_integer(value: Column, data_type: str) -> Column:
    """Cast a number to an integer type, returning null if it has a fractional part or overflows."""
    int_value = value.try_cast(data_type)
    return when(int_value == value, int_value)


def helpful_rate(votes: Column) -> Column:
    """Compute the ratio from ``[helpful votes, total votes]``. It is not capped at 1, and is 0.0 with no votes."""
    return safe_divide(get(votes, 0), get(votes, 1))


def running_extreme(polarities: Column) -> Column:
    """Reduce the polarities in order, replacing the signed accumulator with any whose absolute value exceeds it.

    The accumulator keeps its sign, so a negative value is replaced by the next one: ``[-0.8, 0.1]`` gives 0.1.
    Existing feature tables were built this way, and new rows must stay comparable with them.
    """
    return aggregate(
        polarities,
        lit(0.0),
        lambda acc, x: when(exceeds_threshold(F.abs(x), acc), x).otherwise(acc),
    )


def seeded_hash_bucket(key: Column, seed: int) -> Column:
    """Hash the key and seed into a deterministic, pseudorandom bucket from 0 to 99."""
    digest = md5(concat(lit(f"{seed}:"), key.cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")
