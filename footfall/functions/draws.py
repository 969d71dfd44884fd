"""Deterministic, hash-based random sampling.

Each sample is derived from the hash of a key and a salt. Unlike ``rand``, it is stable across task
retries and repartitioning. Samples with different salts are independent.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, xxhash64

_PROBABILITY_RESOLUTION = 1_000_000_000


def sample_int(key: Column, salt: str, low: int, high: int) -> Column:
    """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
    return pmod(xxhash64(lit(salt), key), lit(high - low + 1)) + low


def sample_choice(key: Column, salt: str, choices: Sequence) -> Column:
    """Sample one element uniformly from ``choices``."""
    return get(
        lit(list(choices)), sample_int(key, salt, 0, len(choices) - 1).cast("int")
    )


def sample_bernoulli(key: Column, salt: str, probability: float) -> Column:
    """Return true with the given probability. A key selected at one probability is selected at all higher ones."""
    return sample_int(key, salt, 0, _PROBABILITY_RESOLUTION - 1) < int(
        probability * _PROBABILITY_RESOLUTION
    )
