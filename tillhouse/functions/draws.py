"""Deterministic pseudo-random values derived only from a seed and a row key.

``rand(seed)`` depends on partitioning and, after a shuffle, can change when a task is retried.
Hashing the seed with a key makes each row's value reproducible on any cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    floor,
    get,
    lit,
    log,
    pmod,
    rint,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

_MANTISSA_BITS = 53


def uniform(seed: int | str, *keys: Column | str) -> Column:
    """Sample uniformly from [0, 1); different seeds give independent samples."""
    bits = shiftrightunsigned(xxhash64(lit(str(seed)), *keys), 64 - _MANTISSA_BITS)
    return bits * 2.0**-_MANTISSA_BITS


def uniform_integer(seed: int | str, key: Column, low: int, high: int) -> Column:
    """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
    return floor(uniform(seed, key) * (high - low + 1)) + low


def uniform_amount(
    seed: int | str, key: Column, max_amount: float, decimals: int = 2
) -> Column:
    """Sample uniformly from 0 to ``max_amount`` and round to ``decimals`` places."""
    return round_to_decimals(uniform(seed, key) * max_amount, decimals)


def normal(seed: int | str, key: Column) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(1 - uniform(f"{seed}/radius", key)))
    return radius * cos(math.tau * uniform(f"{seed}/angle", key))


def choice(seed: int | str, key: Column, values: Sequence[str]) -> Column:
    """Choose one of ``values`` with equal probability."""
    return cycle_values(uniform_integer(seed, key, 0, len(values) - 1), values)


def cycle_values(index: Column, values: Sequence[str]) -> Column:
    """Return the element of ``values`` at the zero-based ``index``, wrapping around."""
    return get(lit(list(values)), pmod(index, lit(len(values))).cast("int"))


def round_to_decimals(value: Column, decimals: int) -> Column:
    """Round a random value to ``decimals`` places; ties do not matter, so float math is enough."""
    return rint(value * 10**decimals) / 10**decimals
