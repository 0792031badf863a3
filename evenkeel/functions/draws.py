"""Deterministic pseudorandom values derived by hashing a seed, a salt and the row key.

Unlike ``rand()`` and ``randomSplit``, results are stable across repartitioning and task retries. A separate salt per
use case keeps the values independent: for example, a row's fold is uncorrelated with its train/test split.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_MANTISSA_BITS = 53


def uniform(salt: str, *keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    hash_value = F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)
    return F.shiftrightunsigned(hash_value, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def uniform_index(
    size: Column | int, salt: str, *keys: Column | str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed integer from 0 to ``size - 1``, inclusive."""
    return (uniform(salt, *keys, seed=seed) * size).cast("int")
