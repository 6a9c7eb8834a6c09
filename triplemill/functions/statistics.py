"""Statistical tests for 2x2 contingency tables with cells ``a`` (both), ``b`` and ``c`` (one only), ``d`` (neither)."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-300

# Lookup table of log(n!) - (n log n - n) for values of n too small for Stirling's series.
_SMALL_REMAINDERS = np.array(
    [0.0] + [math.lgamma(n + 1) - n * math.log(n) + n for n in range(1, 64)]
)


def _factorial_remainder(n: np.ndarray) -> np.ndarray:
    limit = len(_SMALL_REMAINDERS)
    large_n = np.maximum(n, limit)
    series = (
        np.log(2 * np.pi * large_n) / 2
        + 1 / (12 * large_n)
        - 1 / (360 * large_n**3)
        + 1 / (1260 * large_n**5)
    )
    return np.where(
        n < limit, _SMALL_REMAINDERS[np.minimum(n, limit - 1).astype(int)], series
    )


def _log_probability(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return the log probability of a contingency table given its marginal totals.

    Uses each cell's deviation from its expected count (Loader 2000), because subtracting log factorials loses
    precision on a large corpus.
    """
    total = a + b + c + d
    residual = (a * d - b * c) / total
    result = sum(
        map(_factorial_remainder, (a + b, c + d, a + c, b + d))
    ) - _factorial_remainder(total)
    cells = (
        (a, b, c, residual),
        (b, a, d, -residual),
        (c, d, a, -residual),
        (d, c, b, residual),
    )
    for observed, row_neighbour, column_neighbour, deviation in cells:
        expected = (observed + row_neighbour) * (observed + column_neighbour) / total
        ratio = np.divide(
            deviation, expected, out=np.zeros_like(observed), where=observed > 0
        )
        result -= observed * np.log1p(ratio) + _factorial_remainder(observed)
    return result


def _sum_decreasing_tail(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return P(first cell >= a). ``a`` must exceed its expected count so that the terms decrease monotonically."""
    total = np.ones_like(a)
    term = np.ones_like(a)
    active = np.arange(len(a))
    step = 0
    while len(active):
        term = (
            term
            * (b[active] - step)
            * (c[active] - step)
            / ((a[active] + step + 1) * (d[active] + step + 1))
        )
        total[active] += term
        above_tolerance = term > 1e-18
        active = active[above_tolerance]
        term = term[above_tolerance]
        step = step + 1
    return np.exp(_log_probability(a, b, c, d) + np.log(total))


def _upper_tail(
    first: pd.Series, second: pd.Series, third: pd.Series, fourth: pd.Series
) -> pd.Series:
    a, b, c, d = (cell.to_numpy(dtype=float) for cell in (first, second, third, fourth))
    p_values = np.ones_like(a)
    is_high = a * d > b * c
    p_values[is_high] = _sum_decreasing_tail(
        a[is_high], b[is_high], c[is_high], d[is_high]
    )
    is_low = ~is_high & (a > 0) & (d > 0)
    p_values[is_low] = 1 - _sum_decreasing_tail(
        b[is_low] + 1, a[is_low] - 1, d[is_low] - 1, c[is_low] + 1
    )
    return pd.Series(np.clip(p_values, MIN_P_VALUE, 1))


def fisher_greater(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return the p-value of Fisher's one-sided exact test: the hypergeometric probability P(first cell >= a)."""
    return F.pandas_udf(_upper_tail, "double")(a, b, c, d)


def odds_ratio(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return the odds ratio, adding 0.5 to every cell (Haldane-Anscombe) to keep it finite for zero counts."""
    return (a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))
