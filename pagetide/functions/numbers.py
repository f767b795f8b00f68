"""Strict integer parsing and small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores at this many decimals so that floating-point error does not affect sort order.
SCORE_DECIMALS = 6


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign, returning null on invalid input or overflow.

    A plain cast would also accept leading or trailing tabs and control characters.
    """
    is_unpadded = text.between("+", ":") & F.substring(text, -1, 1).between("0", "9")
    return F.when(is_unpadded, text.try_cast(data_type))


def widen_count(count: Column) -> Column:
    """Cast a count to decimal to avoid overflow and precision loss in multiplication."""
    return count.cast("decimal(20,0)")


def sum_where(condition: Column, measure: str) -> Column:
    """Sum `measure` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(measure)).otherwise(0))


def argmax_label(label: str, measure: str) -> Column:
    """Return the group's non-null `label` with the max integer `measure`; ties pick the smallest."""
    # Unlike negation, the bitwise complement reverses the order without overflowing.
    sort_key = F.struct(F.bitwise_not(measure).alias("order"), label)
    return F.min(F.when(F.col(label).isNotNull(), sort_key))[label]


def array_sum(values: Column) -> Column:
    """Sum an array's elements in order, returning a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
