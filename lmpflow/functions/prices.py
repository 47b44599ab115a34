"""Price aggregates that do not depend on summation order.

Prices are also summed as whole micro-units in a 64-bit integer, which is exact
in any order, and divided once at the end. A mean that is mathematically a
whole number of cents therefore comes out as exactly that double, so a
recomputed hourly mean compares equal to the same price stored earlier. Prices
that do not fit, because they are huge, infinite or finer than a micro-unit,
make that sum differ from the plain one by more than rounding; the plain mean
then stands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


#: Relative to the size of the prices, what rounding can change in a mean.
ROUNDING = 1e-12


def micro_units(price: Column) -> Column:
    """A price as a whole number of millionths (null stays null).

    `rint` rounds in the double domain (Spark's `round` goes through
    BigDecimal and costs several times more per row)."""
    return F.rint(price * F.lit(MICROS)).try_cast("long")


def mean_parts(price: Column) -> list[Column]:
    """The sums a mean is made from; they can be added up in any grouping."""
    return [
        F.try_sum(micro_units(price)).alias("price_micros"),
        F.sum(price).alias("price_sum"),
        F.sum(F.abs(price)).alias("price_size"),
        F.count(price).alias("price_count"),
    ]


def mean_from_parts(micros: Column, total: Column, size: Column, count: Column) -> Column:
    """Mean of the non-null prices from their sums, null when there are none."""
    n = count.cast("double")
    plain, whole = total / n, micros.cast("double") / n / F.lit(float(MICROS))
    same = (size < float("inf")) & (F.abs(whole - plain) <= size / n * ROUNDING)
    return F.when(count > 0, F.when(same, whole).otherwise(plain))


def exact_mean(price: Column) -> Column:
    """Mean of the non-null prices, null when there are none."""
    return mean_from_parts(*mean_parts(price))
