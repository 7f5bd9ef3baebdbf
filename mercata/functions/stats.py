"""Statistical column expressions.

Spark has no error function, so the normal and chi-square tails are Arrow-batched
pandas UDFs.  They only ever run on rows already reduced to one per experiment
(or per experiment and replicate), never on raw exposure rows.  Quantiles of the
normal distribution are constants computed once on the driver.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_STD_NORMAL = NormalDist()


def normal_quantile(p: float) -> float:
    """Inverse standard normal CDF (driver-side constant)."""
    return _STD_NORMAL.inv_cdf(p)


def _erfc_series(x: pd.Series) -> pd.Series:
    values = x.to_numpy(dtype="float64", na_value=np.nan)
    out = np.array([math.erfc(v) if not math.isnan(v) else np.nan for v in values])
    return pd.Series(out)


@F.pandas_udf(DoubleType())
def _normal_sf(z: pd.Series) -> pd.Series:
    return 0.5 * _erfc_series(z / math.sqrt(2.0))


@F.pandas_udf(DoubleType())
def _two_sided_p(z: pd.Series) -> pd.Series:
    return _erfc_series(z.abs() / math.sqrt(2.0))


def _chi2_sf_scalar(x: float, dof: float) -> float:
    """Upper tail of the chi-square distribution for whole degrees of freedom.

    Closed forms of the regularised upper incomplete gamma function Q(k/2, x/2):
    a finite Poisson sum for even k, erfc plus a finite sum for odd k.
    """
    if math.isnan(x) or math.isnan(dof) or dof < 1:
        return float("nan")
    k = int(dof)
    if x <= 0:
        return 1.0
    half = x / 2.0
    if k % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, k // 2):
            term *= half / i
            total += term
        return min(1.0, math.exp(-half) * total)
    total = math.erfc(math.sqrt(half))
    # terms x^(i-1/2) e^(-x) / Gamma(i+1/2) for i = 1 .. (k-1)/2
    term = math.exp(-half) * math.sqrt(half) / math.gamma(1.5)
    for i in range(1, (k - 1) // 2 + 1):
        if i > 1:
            term *= half / (i - 0.5)
        total += term
    return min(1.0, total)


@F.pandas_udf(DoubleType())
def _chi2_sf(x: pd.Series, dof: pd.Series) -> pd.Series:
    xs = x.to_numpy(dtype="float64", na_value=np.nan)
    ks = dof.to_numpy(dtype="float64", na_value=np.nan)
    return pd.Series([_chi2_sf_scalar(a, b) for a, b in zip(xs, ks)])


def normal_cdf(z) -> Column:
    """Standard normal CDF, Phi(z) = P(Z <= z)."""
    z = F.col(z) if isinstance(z, str) else z
    return _normal_sf(-z.cast("double"))


def two_sided_p_value(z) -> Column:
    """Two-sided p-value of a standard normal statistic: erfc(|z| / sqrt 2)."""
    z = F.col(z) if isinstance(z, str) else z
    return _two_sided_p(z.cast("double"))


def chi2_sf(x, dof) -> Column:
    """Upper tail P(X >= x) of the chi-square distribution with ``dof`` degrees."""
    x = F.col(x) if isinstance(x, str) else x
    dof = F.col(dof) if isinstance(dof, str) else dof
    return _chi2_sf(x.cast("double"), dof.cast("double"))


def chi2_sf_value(x: float, dof: int) -> float:
    """Driver-side version of ``chi2_sf`` for tests and constants."""
    return _chi2_sf_scalar(float(x), float(dof))
