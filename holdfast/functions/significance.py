"""SQL expressions for drift test p-values and the resulting drift categories."""

from __future__ import annotations

# Significance levels: p-values below these indicate drift and possible drift, respectively.
DRIFT_ALPHA = 0.05
POSSIBLE_DRIFT_ALPHA = 0.15
MIN_REPORTED_P_VALUE = 1e-9


def kolmogorov_tail(scaled_distance: str) -> str:
    """Compute the survival function of the limiting Kolmogorov distribution (Smirnov 1948).

    Returns 1 below 0.2, where the alternating series converges slowly and the result is 1 to
    twelve digits.
    """
    term = f"if(j % 2 = 1, 2, -2) * exp(-2 * pow(j * ({scaled_distance}), 2))"
    series = f"aggregate(sequence(100, 1, -1), 0D, (total, j) -> total + {term})"
    return f"if({scaled_distance} < 0.2D, 1D, {series})"


def chi_square_tail(statistic: str, degrees_of_freedom: str) -> str:
    """Compute the chi-square survival function for any number of degrees of freedom.

    This is the regularised incomplete gamma function Q(a, x). It uses the power series for
    x < a + 1 and otherwise the continued fraction, which preserves precision for tiny tail
    probabilities (Abramowitz and Stegun 6.5.29 and 6.5.31). Both need about sqrt(a) terms.
    """
    a = f"(({degrees_of_freedom}) / 2D)"
    x = f"(({statistic}) / 2D)"
    steps = f"sequence(200 + CAST(10 * sqrt({a}) AS BIGINT), 1L, -1L)"
    scale = f"exp({a} * ln({x}) - {x} - {_log_gamma(a)})"
    series = f"aggregate({steps}, 1D, (rest, j) -> 1 + rest * {x} / ({a} + j))"
    fraction = f"aggregate({steps}, 0D, (rest, j) -> j * ({a} - j) / ({x} + 2*j + 1 - {a} + rest))"
    return f"""CASE WHEN {a} <= 0 OR {x} <= 0 THEN 1D
                    WHEN {x} < {a} + 1 THEN 1 - {scale} * {series} / {a}
                    ELSE {scale} / ({x} + 1 - {a} + {fraction}) END"""


def zero_if_negligible(p_value: str) -> str:
    """Replace p-values below `MIN_REPORTED_P_VALUE` with 0 for reporting."""
    return f"if({p_value} < {MIN_REPORTED_P_VALUE}D, 0D, {p_value})"


def drift_category(p_value: str) -> str:
    return f"""CASE WHEN {p_value} IS NULL THEN 'UNSCORED'
                    WHEN {p_value} < {DRIFT_ALPHA}D THEN 'DRIFT'
                    WHEN {p_value} < {POSSIBLE_DRIFT_ALPHA}D THEN 'POSSIBLE_DRIFT'
                    ELSE 'NO_DRIFT' END"""


def _log_gamma(a: str) -> str:
    """Compute ln(Gamma(a)) from Stirling's series at a + 40, where three terms suffice."""
    z = f"({a} + 40)"
    stirling = (
        f"({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2"
        f" + 1 / (12 * {z}) - 1 / (360 * pow({z}, 3)) + 1 / (1260 * pow({z}, 5))"
    )
    return f"aggregate(sequence(0, 39), {stirling}, (total, i) -> total - ln({a} + i))"
