"""A keyed permutation of an integer range of any size, computed per row without a sort or a lookup table."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cornerwise.llm.corpus import bind_once

ROUNDS = 6


def permute_index(index: Column, size: int, key: int) -> Column:
    """Map `index` through the permutation of 0 .. `size` - 1 selected by `key`.

    A Feistel network permutes the smallest perfect-square domain that contains the range. Out-of-range
    results are fed back in until they fall within the range (cycle-walking; Black and Rogaway, 2002).
    A walk never revisits an out-of-range value, so the number of such values bounds its length. The
    permutation shuffles well, but is not cryptographically secure.
    """
    radix = math.isqrt(max(size, 1) - 1) + 1
    n_out_of_range = radix * radix - size

    def apply_round(value: Column, round_number: Column) -> Column:
        left = call_function("div", value, lit(radix))
        right = value % radix
        return (
            right * radix
            + (left + pmod(xxhash64(lit(key), round_number, right), lit(radix))) % radix
        )

    def apply_network(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(ROUNDS)), value, apply_round)

    def cycle_walk(start: Column) -> Column:
        steps = array_repeat(start, when(start < size, 0).otherwise(n_out_of_range))
        return aggregate(
            steps,
            start,
            lambda value, _: when(value < size, value).otherwise(apply_network(value)),
        )

    return bind_once(apply_network(index.cast("bigint")), cycle_walk)
