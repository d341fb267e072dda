"""Exponential decay weighting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WEIGHT_RESOLUTION = 2**16


def decayed_sum(value: Column, age: Column, half_life: float) -> Column:
    """Sum integer values with weights that halve for every ``half_life`` of age.

    Weights are quantized to short binary fractions, which doubles add exactly, so the result is independent
    of row order. Weights are clamped so that they never decay to zero.
    """
    return (
        F.sum(
            value
            * F.greatest(
                F.rint(F.pow(0.5, age / half_life) * _WEIGHT_RESOLUTION), F.lit(1)
            )
        )
        / _WEIGHT_RESOLUTION
    )


def decayed_count(periods: int, half_life: float) -> float:
    """Return the sum of the decay weights for ages 0 to ``periods - 1``."""
    decay_factor = 0.5 ** (1 / half_life)
    return (1 - decay_factor**periods) / (1 - decay_factor)
