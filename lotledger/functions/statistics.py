"""Aggregates for linear regression and forecast errors. All support partial aggregation."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANCE_LEVEL = 0.05
# Probabilities and densities below this threshold are reported as zero.
UNDERFLOW_THRESHOLD = 1e-300


def has_variance(value: Column) -> Column:
    """Check whether a group has at least two distinct values.

    Compares the exact min and max, as a constant's computed variance can be slightly above zero.
    """
    return F.min(value) < F.max(value)


def standard_deviation(value: Column) -> Column:
    """Compute the population standard deviation, returning exactly zero for a constant."""
    return has_variance(value).cast("int") * F.stddev_pop(value)


def flush_to_zero(value: Column) -> Column:
    """Replace values below ``UNDERFLOW_THRESHOLD``, which are inaccurate, with zero."""
    return F.when(value < UNDERFLOW_THRESHOLD, 0.0).otherwise(value)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Compute the two-sided t-test p-value for zero correlation (or slope) over ``n`` rows.

    The tail probability is the regularised incomplete beta function I(1 - r^2; (n - 2) / 2, 1 / 2)
    from Apache Commons Math, which ships with Spark. Computing it directly rather than as
    1 - CDF keeps it accurate far below 1e-16.
    """
    p_value = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        (1 - r) * (1 + r),
        (n - 2) / 2.0,
        F.lit(0.5),
    )
    return F.when(r.isNotNull() & (n > 2), flush_to_zero(p_value.cast("double")))


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Compute the chi-squared upper-tail probability with the regularised upper gamma function."""
    p_value = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        dof / 2.0,
        statistic / 2.0,
    )
    return F.when(
        statistic.isNotNull() & (dof > 0), flush_to_zero(p_value.cast("double"))
    )


@dataclass(frozen=True)
class LineFit:
    """Aggregates for least-squares regression of ``y`` on ``x``. Expects both to be non-null."""

    x: Column
    y: Column

    @property
    def slope(self) -> Column:
        """Regression slope; null if x is constant."""
        slope = F.when(has_variance(self.y), F.regr_slope(self.y, self.x)).otherwise(
            0.0
        )
        return F.when(has_variance(self.x), slope)

    @property
    def intercept(self) -> Column:
        """Regression intercept; null if x is constant."""
        return F.avg(self.y) - self.slope * F.avg(self.x)

    @property
    def correlation(self) -> Column:
        """Pearson's r; null if either variable is constant."""
        r = F.try_divide(
            F.covar_pop(self.x, self.y), F.stddev_pop(self.x) * F.stddev_pop(self.y)
        )
        return F.when(
            has_variance(self.x) & has_variance(self.y),
            F.signum(r) * F.least(F.abs(r), F.lit(1.0)),
        )

    @property
    def p_value(self) -> Column:
        """P-value for zero slope; null if the correlation is null or with fewer than three rows."""
        return correlation_p_value(self.correlation, F.count(self.y))


@dataclass(frozen=True)
class ForecastErrors:
    """Aggregates for forecast error metrics. Rows where ``actual`` is null are ignored."""

    actual: Column
    predicted: Column

    @property
    def _error(self) -> Column:
        return self.predicted.cast("double") - self.actual

    @property
    def bias(self) -> Column:
        """Mean error (predicted minus actual)."""
        return F.avg(self._error)

    @property
    def mae(self) -> Column:
        """Mean absolute error."""
        return F.avg(F.abs(self._error))

    @property
    def rmse(self) -> Column:
        """Root mean squared error."""
        return F.sqrt(F.avg(self._error**2))

    @property
    def r2(self) -> Column:
        """Coefficient of determination; null if ``actual`` is constant."""
        unexplained_fraction = F.try_divide(
            F.avg(self._error**2), F.var_pop(self.actual)
        )
        return F.when(has_variance(self.actual), 1 - unexplained_fraction)
