"""Deterministic random numbers derived from a row's key.

``rand()`` depends on partitioning and may change when a task is retried; a hash of the key is stable.
``salt`` keeps the draws of different steps independent when they share a seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log1p, shiftrightunsigned, sqrt, xxhash64


def random_bits(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed signed 64-bit integer."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return shiftrightunsigned(random_bits(salt, seed, *key_cols), 11) / float(2**53)


def gaussian(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a standard normal double, using the Box-Muller transform."""
    radius = sqrt(-2 * log1p(-uniform(f"{salt} radius", seed, *key_cols)))
    return radius * cos(2 * math.pi * uniform(f"{salt} angle", seed, *key_cols))
