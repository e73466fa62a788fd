"""Statistical column expressions evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-15


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp a non-null value into [lo, hi]; null stays null."""
    return F.when(c.isNull(), None).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def binary_cross_entropy(label: Column, pred: Column, eps: float = EPS) -> Column:
    """-(y ln p + (1 - y) ln(1 - p)) with p clipped to [eps, 1 - eps]."""
    p = clip(pred.cast("double"), eps, 1.0 - eps)
    y = label.cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom.

    p = I_x(dof / 2, 1 / 2) with x = dof / (dof + t^2), the regularized
    incomplete beta function, computed by the Commons Math library that
    ships with Spark. Null when t or dof is null.
    """
    x = dof.cast("double") / (dof.cast("double") + t * t)
    call = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                           x, dof.cast("double") / F.lit(2.0), F.lit(0.5))
    return F.when(t.isNull() | dof.isNull(), None).otherwise(call.cast("double"))


def is_nan_safe(c: Column) -> Column:
    """True for NaN, false for null and numbers."""
    return F.coalesce(F.isnan(c), F.lit(False))


def nan_to_null(c: Column) -> Column:
    """Read NaN as a missing value."""
    return F.when(~is_nan_safe(c), c)
