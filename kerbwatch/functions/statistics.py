"""Significance of a two-sample Kolmogorov-Smirnov statistic."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, sequence, sqrt, try_divide, when

# Below this z the p-value is 1 to twelve decimals; at or above it, terms after the 40th are negligible.
KS_SERIES_CUTOFF = 0.2
SERIES_TERMS = 40


def kolmogorov_p_value(statistic: Column, n_first: Column, n_second: Column) -> Column:
    """Compute the asymptotic p-value of a two-sample Kolmogorov-Smirnov statistic."""
    z = statistic * sqrt(
        try_divide(n_first.cast("double") * n_second, n_first + n_second)
    )
    series = aggregate(
        sequence(lit(SERIES_TERMS), lit(1)),
        lit(0.0),
        lambda acc, k: exp(-2.0 * k * k * z * z) - acc,
    )
    return when(z < KS_SERIES_CUTOFF, 1.0).otherwise(2 * series)
