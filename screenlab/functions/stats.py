"""Statistical column expressions that Spark SQL lacks as built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null() -> Column:
    return F.lit(None).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """The regularized incomplete beta function ``I_x(a, b)``.

    Evaluated in the JVM by the Apache Commons Math library that ships with
    Spark, called through ``java_method``; the caller guards degenerate
    arguments.
    """
    return F.java_method(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def f_test_p_value(ssb: Column, ssw: Column, n: Column, k: Column) -> Column:
    """Upper-tail p-value of the one-way ANOVA F statistic.

    With ``F = (SSB/(k-1)) / (SSW/(N-k))`` the tail ``P(F(k-1, N-k) > F)``
    equals ``I_x((N-k)/2, (k-1)/2)`` at ``x = SSW / (SSB + SSW)``.  Null when
    ``SSB + SSW = 0``; 0 when ``SSW = 0 < SSB``.
    """
    sst = ssb + ssw
    x = ssw / sst
    a = (n - k).cast("double") / 2.0
    b = (k - 1).cast("double") / 2.0
    return (
        F.when(sst.isNull() | (sst == 0), _null())
        .when(ssw == 0, F.lit(0.0))
        .when((a <= 0) | (b <= 0), _null())
        .otherwise(regularized_beta(x, a, b))
    )


def welch_p_value(difference: Column, n1: Column, var1: Column, n2: Column, var2: Column) -> Column:
    """Two-sided p-value of Welch's t-test for two means that differ by ``difference``.

    ``var1`` and ``var2`` are sample variances; degrees of freedom follow Welch and
    Satterthwaite.  Null when both variances are 0.
    """
    e1, e2 = var1 / n1, var2 / n2
    total = e1 + e2
    freedom = total * total / (e1 * e1 / (n1 - 1) + e2 * e2 / (n2 - 1))
    x = freedom / (freedom + difference * difference / total)
    return F.when(total > 0, regularized_beta(x, freedom / 2, F.lit(0.5)))


def normal_p_value(z: Column) -> Column:
    """Two-sided p-value of a standard normal statistic."""
    tail = F.java_method(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), (F.abs(z) / F.sqrt(F.lit(2.0))).cast("double"))
    return tail.cast("double")


def corrected_skewness(n: Column, g1: Column, m2_zero: Column) -> Column:
    """Sample (bias-corrected) skewness ``G1 = g1 sqrt(n(n-1)) / (n-2)``.

    Null below three values; 0 when every value is equal.
    """
    nd = n.cast("double")
    return (
        F.when(n < 3, _null())
        .when(m2_zero, F.lit(0.0))
        .otherwise(g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))
    )


def corrected_kurtosis(n: Column, g2: Column, m2_zero: Column) -> Column:
    """Sample excess kurtosis ``G2 = ((n+1) g2 + 6)(n-1) / ((n-2)(n-3))``.

    Null below four values; 0 when every value is equal.
    """
    nd = n.cast("double")
    return (
        F.when(n < 4, _null())
        .when(m2_zero, F.lit(0.0))
        .otherwise(((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))
    )
