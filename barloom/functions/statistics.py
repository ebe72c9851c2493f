"""Correlation and least-squares expressions that return null on degenerate input.

Spark's ``corr`` raises on a constant series in ANSI mode, so one halted stock would fail a job.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present, clamp

# When r squared times the degrees of freedom exceeds this threshold, the p-value is below 1e-17.
_CERTAIN = 80


@dataclass(frozen=True)
class Moments:
    """Count, means, population variances and covariance of paired values.

    A variance is exactly zero if and only if its variable is constant.
    """

    n: Column
    mean_x: Column
    mean_y: Column
    var_x: Column
    var_y: Column
    covariance: Column

    @classmethod
    def of(cls, x: str, y: str) -> Self:
        """Build group aggregates over the rows where both values are non-null."""
        both_present = all_present(x, y)
        x, y = (F.when(both_present, F.col(name).cast("double")) for name in (x, y))
        # Merging partial variances can add rounding error, so detect constants with min and max.
        var_x, var_y = (
            F.when(F.min(col) < F.max(col), F.var_pop(col)).otherwise(0.0)
            for col in (x, y)
        )
        return cls(F.count(x), F.avg(x), F.avg(y), var_x, var_y, F.covar_pop(x, y))

    @classmethod
    def over(cls, x: str, y: str, window: WindowSpec) -> Self:
        """Build aggregates over ``window``. Both columns must be non-null."""
        aggregates = (
            F.count("*"),
            F.avg(x),
            F.avg(y),
            F.var_pop(x),
            F.var_pop(y),
            F.covar_pop(x, y),
        )
        return cls(*(aggregate.over(window) for aggregate in aggregates))

    @classmethod
    def from_struct(cls, column: str) -> Self:
        """Read the moments from a struct column created by :meth:`as_struct`."""
        return cls(*(F.col(f"{column}.{name}") for name in cls.__dataclass_fields__))

    def as_struct(self) -> Column:
        """Pack the moments into a struct column so each is computed once and can be reused."""
        return F.struct(*(moment.alias(name) for name, moment in vars(self).items()))

    @property
    def r(self) -> Column:
        """Pearson correlation coefficient; null if either variable is constant."""
        return clamp(
            F.try_divide(self.covariance, F.sqrt(self.var_x * self.var_y)), -1.0, 1.0
        )

    @property
    def slope(self) -> Column:
        """Slope of the least-squares line of y on x; null if x is constant."""
        return F.try_divide(
            F.when(self.var_y > 0, self.covariance).otherwise(0.0), self.var_x
        )

    @property
    def intercept(self) -> Column:
        """Intercept of the least-squares line of y on x."""
        return self.mean_y - self.slope * self.mean_x


def correlation_p_value(r: Column, dof: Column) -> Column:
    """Compute a correlation's two-sided p-value using Student's t with ``dof`` degrees of freedom.

    For integer degrees of freedom the distribution is a finite series (Abramowitz and Stegun,
    26.7.3 and 26.7.4), evaluated here by Horner's rule. The absolute error is about 1e-13.
    """
    sine, cosine_squared = F.abs(r), 1 - r * r
    series = F.when(dof < 2, 0.0).otherwise(
        F.aggregate(
            F.sequence(dof, F.lit(2), F.lit(-2)),
            F.lit(0.0),
            lambda acc, k: 1 + acc * cosine_squared * (k - 1) / k,
        )
    )
    central_prob = F.when(dof % 2 == 0, sine * series).otherwise(
        (F.asin(sine) + sine * F.sqrt(cosine_squared) * series) * (2 / math.pi)
    )
    p_value = F.when(r * r * dof > _CERTAIN, 0.0).otherwise(
        F.greatest(1 - central_prob, F.lit(0.0))
    )
    return F.when(r.isNotNull() & (dof > 0), p_value)
