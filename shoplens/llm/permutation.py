"""A keyed permutation of row numbers as a column expression.

A Feistel network mixes the two digits of a row number written in a mixed radix
``rows x columns`` that just covers ``0 .. size - 1``; numbers that land beyond
``size`` walk on along their cycle until they are back inside. The result needs
no table and no shuffle: any machine can compute where a row goes.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6
# Fewer than sqrt(size) + 1 numbers lie beyond ``size``, and a walk meets each at
# most once: 32 steps always suffice up to a thousand rows. Above that, a further
# step is needed with a chance below 1/32 each time, so never 32 times in practice.
WALK_STEPS = 32


def permute(number: Column, size: int, key: int) -> Column:
    """Where ``number`` (0 .. size - 1) goes in the shuffled order of that key."""
    rows = isqrt(max(size - 1, 0)) + 1
    columns = max(-(-size // rows), 1)

    def mix(value: Column, other: Column, turn: Column, radix: int) -> Column:
        return F.pmod(value + F.pmod(F.xxhash64(F.lit(key), turn, other), F.lit(radix)),
                      F.lit(radix))

    def turn_digits(digits: Column, turn: Column) -> Column:
        row, column = digits["row"], digits["column"]
        return F.when(turn % 2 == 0, F.struct(mix(row, column, turn, rows).alias("row"),
                                              column.alias("column"))
                      ).otherwise(F.struct(row.alias("row"),
                                           mix(column, row, turn, columns).alias("column")))

    def network(value: Column) -> Column:
        start = F.struct(F.floor(value / columns).cast("bigint").alias("row"),
                         (value % columns).alias("column"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn_digits,
                           lambda digits: digits["row"] * columns + digits["column"])

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK_STEPS)), network(number.cast("bigint")),
        lambda at, _: F.when(at < size, at).otherwise(network(at)))
