"""Tail probabilities and Poisson sampling as column expressions, so statistical tests run inside the query plan.

Substituting ``t = sqrt(dof) * tan(angle)`` turns Student's t density into ``cos(angle) ** (dof - 1)`` on a finite
interval. This is smooth enough for a single Gauss-Legendre quadrature rule, from one degree of freedom to trillions.
"""

import math
from itertools import accumulate

from numpy.polynomial.legendre import leggauss
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan2,
    exp,
    expr,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    tan,
    try_divide,
    when,
)

# Smaller p-values are reported as 0 because that precision is not meaningful for real data.
MIN_P_VALUE = 1e-9

_QUADRATURE_NODES = 48
_NEWTON_STEPS = 40
# The density is integrated until it has decayed by a factor of at least exp(40).
_TAIL_DECAY = 40.0
# A Poisson(1) sample exceeds this with probability below 1e-14.
_MAX_POISSON_COUNT = 16


def _gauss_legendre_nodes() -> Column:
    """Return the Gauss-Legendre nodes and weights on [0, 1]."""
    nodes = zip(*(values.tolist() for values in leggauss(_QUADRATURE_NODES)))
    structs = [
        f"named_struct('at', {(x + 1) / 2}D, 'weight', {weight / 2}D)"
        for x, weight in nodes
    ]
    return expr(f"array({', '.join(structs)})")


def _density(angle: Column, dof: Column) -> Column:
    return exp((1 - dof) / 2 * log1p(F.pow(tan(angle), 2)))


def _tail_mass(angle: Column, dof: Column) -> Column:
    upper_bound = least(
        lit(math.pi / 2),
        sqrt(angle * angle + try_divide(lit(2 * _TAIL_DECAY), dof - 1)),
    )
    width = upper_bound - angle
    return width * aggregate(
        _gauss_legendre_nodes(),
        lit(0.0),
        lambda acc, node: acc
        + node["weight"] * _density(angle + width * node["at"], dof),
    )


def _zero_small_p_value(p_value: Column) -> Column:
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def student_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of Student's t, or null if ``dof < 1``."""
    angle = atan2(F.abs(t), sqrt(dof))
    return when(
        dof >= 1,
        _zero_small_p_value(
            try_divide(_tail_mass(angle, dof), _tail_mass(lit(0.0), dof))
        ),
    )


def student_critical_value(confidence: float, dof: Column) -> Column:
    """Return the two-sided critical t value for a confidence level, or null if ``dof < 1``."""
    if not 0 < confidence < 1:
        raise ValueError(
            f"confidence must lie strictly between 0 and 1, got {confidence}"
        )
    target_mass = (1 - confidence) * _tail_mass(lit(0.0), dof)
    # The tail mass is convex and decreasing, so Newton's method converges from 0 without overshooting.
    root = aggregate(
        sequence(lit(1), lit(_NEWTON_STEPS)),
        lit(0.0),
        lambda angle, _: angle
        + try_divide(_tail_mass(angle, dof) - target_mass, _density(angle, dof)),
    )
    return when(dof >= 1, sqrt(dof) * tan(root))


def chi_square_2_p_value(statistic: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution with two degrees of freedom."""
    return _zero_small_p_value(exp(-statistic / 2))


def poisson_count(random_bits: Column) -> Column:
    """Convert a uniformly distributed ``bigint``, such as a hash, to a Poisson sample with mean 1."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    first_threshold, *thresholds = [
        int((probability - 0.5) * 2**64) for probability in cdf
    ]
    sample = when(random_bits < first_threshold, 0)
    for count, threshold in enumerate(thresholds, start=1):
        sample = sample.when(random_bits < threshold, count)
    return sample.otherwise(_MAX_POISSON_COUNT)
