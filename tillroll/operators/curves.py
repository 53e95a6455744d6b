"""Positions on a space-filling curve over several keys.

Rows sorted by one key lie scattered by every other. On this curve, rows that are
close by any of the keys stay close: each key is cut into equally full ranges,
and the bits of the range numbers take turns. Read as a Gray code, neighbours on
the curve differ in the range of one key only, so a file that covers a piece of
the curve covers a narrow range of every key at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each key is cut into ``2**BITS`` ranges.
BITS = 6


def _sum_of_bits(bits: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), [F.shiftleft(bit.cast("long"), place) for place, bit in enumerate(bits)])


def range_edges(rows: DataFrame, keys: dict[str, Column]) -> dict[str, list]:
    """Values that cut each key into equally full ranges: ``2**BITS - 1`` a
    key, whatever the number of rows. A frequent value repeats."""
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    found = rows.agg(*[F.percentile_approx(key, shares, 10_000).alias(name) for name, key in keys.items()]).first()
    return {name: sorted(found[name] or []) for name in keys}


def range_number(key: Column, edges: list) -> Column:
    """The range a key falls in, found by halving the sorted ``edges``. A value
    that fills several ranges gets the middle one; null counts as the largest."""
    values = sorted(set(edges))
    numbers = [0, *((edges.index(v) + edges.index(v) + edges.count(v) + 1) // 2 for v in values)]

    def between(low: int, high: int) -> Column:
        if low == high:
            return F.lit(numbers[low])
        middle = (low + high) // 2
        return F.when(key < F.lit(values[middle]), between(low, middle)).otherwise(between(middle + 1, high))

    return between(0, len(values))


def with_curve_position(rows: DataFrame, keys: dict[str, Column], edges: dict[str, list], name: str) -> DataFrame:
    """Add the position of each row on the curve; the last key weighs most."""
    numbers = [f"_{name}_{key}" for key in keys]
    placed = rows.withColumns({number: range_number(keys[key], edges[key]) for number, key in zip(numbers, keys)})
    turns = [F.shiftright(number, bit).bitwiseAND(F.lit(1)) for bit in range(BITS) for number in numbers]
    placed = placed.withColumn(name, _sum_of_bits(turns)).drop(*numbers)
    # A bit of the position is the parity of the code's bits from there on.
    return placed.withColumn(name, _sum_of_bits([F.bit_count(F.shiftright(name, place)) % 2 for place in range(len(turns))]))
